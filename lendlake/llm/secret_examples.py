"""Synthetic labelled findings to bootstrap training when no reviewed findings exist yet.

Every value is randomly generated in the published format of a credential type or of a common false
positive. Context words are sampled from the corpus, so the examples match its language.
"""

import base64
import random
import string
import uuid
from collections.abc import Iterator, Sequence

from lendlake.llm.secret_features import Candidate, find_candidates

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "_-"
_BASE64 = _ALPHANUMERIC + "+/"

# Access tokens of common services: prefix, alphabet, and the length after the prefix.
_TOKEN_FORMATS = [
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("AIza", _URL_SAFE, 35),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("xoxb-", _ALPHANUMERIC + "-", 45),
]

# Variable names, assignment templates and document paths to sample from.
_SECRET_NAMES = (
    "password passwd DB_PASSWORD pwd secret client_secret token api_key apiKey".split()
)
_DIGEST_NAMES = (
    "commit sha256 md5 checksum digest etag request_id uuid integrity hash".split()
)
_ASSIGNMENT_TEMPLATES = [
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}: {}",
    '"{}": "{}",',
    "{}='{}'",
]
_PATHS = [
    "",
    "",
    "",
    *"pages/index .env config/app.yml docs/a.md tests/data.py yarn.lock".split(),
]
# Placeholders used instead of a real secret. {} is replaced with a variable name.
_PLACEHOLDERS = (
    "changeme xxxxxxxx ******** [REDACTED] YOUR_{} <{}> ${} ${{{}}} get_{}()".split()
)
# Fallback words for a corpus with a small vocabulary.
_PLAIN_WORDS = (
    "account service request handler default required manager storage network".split()
)


def _generate_secret(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a random secret and a snippet that contains it."""

    def random_string(
        alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            draw.choices(alphabet, k=draw.randint(min_length, max_length or min_length))
        )

    prefix, alphabet, length = draw.choice(_TOKEN_FORMATS)
    token = prefix + random_string(alphabet, length)
    jwt_parts = [
        "eyJ" + random_string(_URL_SAFE, 20, 40),
        "eyJ" + random_string(_URL_SAFE, 30, 120),
    ]
    jwt = ".".join([*jwt_parts, random_string(_URL_SAFE, 43)])
    body = base64.encodebytes(draw.randbytes(draw.randint(48, 600))).decode()
    label = draw.choice(["PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"])
    key_block = f"-----BEGIN {label}-----\n{body}-----END {label}-----"
    human_password = (
        words[0].capitalize()
        + random_string(string.digits, 1, 4)
        + random_string("!#$%", 0, 1)
    )
    random_passwords = [
        random_string(_HEX, 8, 24),
        random_string(_ALPHANUMERIC, 8, 32),
        random_string(_URL_SAFE + "!#$%*", 8, 20),
    ]
    password = draw.choice([*random_passwords, human_password])
    assigned_value = draw.choice(
        [
            password,
            password,
            token,
            random_string(_HEX, 24, 64),
            random_string(_BASE64, 24, 88),
        ]
    )
    examples = [
        (token, token),
        (
            assigned_value,
            draw.choice(_ASSIGNMENT_TEMPLATES).format(
                draw.choice(_SECRET_NAMES), assigned_value
            ),
        ),
        (jwt, draw.choice(["", "Authorization: Bearer "]) + jwt),
        (password, f"postgres://{words[1]}:{password}@db.example.com/{words[2]}"),
        (key_block, key_block),
    ]
    return draw.choices(examples, weights=[7, 10, 1, 1, 1])[0]


def _generate_false_positive(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """Return a harmless value that resembles a secret and a snippet that contains it."""
    parts = words[: draw.randint(2, 6)]
    apply_case = draw.choice([str.lower, str.lower, str.capitalize, str.upper])
    compound = apply_case(draw.choice(["", "", "", "_", "-", "/"]).join(parts))
    readable_id = draw.choice(
        [compound, compound, compound, "".join(map(str.capitalize, parts))]
    )
    digest = draw.randbytes(draw.choice([16, 20, 32]))
    identifiers = [digest.hex(), str(uuid.UUID(bytes=digest[:16]))]
    opaque_id = draw.choice([*identifiers, base64.b64encode(digest).decode()])
    standalone_id = draw.choice(identifiers)
    digit_groups = [f"{draw.randrange(10**4):04d}" for _ in range(draw.randint(4, 5))]
    numeric_id = draw.choice(["", "-"]).join(digit_groups)
    name = draw.choice([draw.choice(_SECRET_NAMES).upper(), "_".join(words[:2])])
    placeholder = draw.choice([*_PLACEHOLDERS, "settings.{}"]).format(name)
    config_values = [
        words[0],
        readable_id,
        numeric_id,
        f"{words[0]}@example.com",
        str(draw.getrandbits(30)),
    ]
    config_value = draw.choice(config_values)
    filler = "".join(
        draw.choices(_BASE64 + "=-:.", k=draw.randint(1, 3))
    ) * 2 ** draw.randint(3, 8)
    template = draw.choice(_ASSIGNMENT_TEMPLATES)
    examples = [
        (readable_id, readable_id),
        (
            opaque_id,
            draw.choice([template, "{} {}"]).format(
                draw.choice(_DIGEST_NAMES), opaque_id
            ),
        ),
        (standalone_id, standalone_id),
        (numeric_id, numeric_id),
        (placeholder, template.format(draw.choice(_SECRET_NAMES), placeholder)),
        (config_value, template.format(words[-1], config_value)),
        (filler, draw.choice([template, "{} {}"]).format(words[-1], filler)),
    ]
    return draw.choices(examples, weights=[9, 3, 1, 1, 3, 3, 1])[0]


def generate_synthetic_findings(
    words: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[Candidate, bool]]:
    """Yield about `count` (candidate, is_secret) pairs, extracted as the scanner would."""
    rng = random.Random(seed)
    words = [*filter(str.isascii, words), *_PLAIN_WORDS]
    for i in range(count):
        is_secret = i % 2 == 0
        value, snippet = (_generate_secret if is_secret else _generate_false_positive)(
            rng, rng.choices(words, k=7)
        )
        before = rng.choices(words, k=6)
        after = rng.choices(words, k=6)
        # Add keyword noise so that a nearby keyword alone cannot determine the label.
        if rng.random() < 0.2:
            keyword = rng.choice(_SECRET_NAMES + _DIGEST_NAMES)
            rng.choice([before, after])[rng.randrange(1, 5)] = keyword
        text = " ".join([*before, snippet, *after])
        for _, candidate in find_candidates(text, rng.choice(_PATHS)):
            if candidate.value == value:
                yield candidate, is_secret
