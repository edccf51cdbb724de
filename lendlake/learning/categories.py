"""Predict missing transaction subcategories with a naive Bayes classifier.

Features are hashed, so the model has a fixed size, trains in one pass and scores without a shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import counterparty, or_empty
from lendlake.learning import common
from lendlake.plans.joins import lookup_join
from lendlake.sources.lake import Lake

MODEL_NAME = "subcategories"
HASH_BUCKETS = 1 << 16


def _with_tokens(transactions: DataFrame) -> DataFrame:
    """Add `tokens` for the counterparty, its words, its first and last word, and the amount bin."""
    direction = or_empty("category")
    first_word = F.get("_words", 0)
    last_word = F.element_at("_words", -1)
    amount_bin = F.floor(F.log2(F.abs(F.nanvl("amount", F.lit(0.0))) + 1))

    def build_token(prefix: str, *parts: Column) -> Column:
        return F.concat_ws("|", F.lit(prefix), direction, *parts)

    transaction_tokens = F.array(
        build_token("payee", F.col("_counterparty")),
        build_token("shape", first_word, last_word),
        build_token("size", first_word, last_word, amount_bin.cast("string")),
    )
    return (
        transactions.withColumn("_counterparty", counterparty("description"))
        .withColumn("_words", F.split("_counterparty", " "))
        .withColumn("tokens", F.array_union("_words", transaction_tokens))
        .drop("_counterparty", "_words")
    )


def train_classifier(
    train: DataFrame, hash_buckets: int = HASH_BUCKETS
) -> PipelineModel:
    """Fit a pipeline that predicts `label` from `description`, `category` and `amount`."""
    label_indexer = StringIndexer(inputCol="label", outputCol="class").fit(train)
    stages = [
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=hash_buckets),
        NaiveBayes(labelCol="class", rawPredictionCol="", smoothing=0.05),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(_with_tokens(train)))


def classify(transactions: DataFrame, model_folder: str) -> DataFrame:
    """Add the `predicted` subcategory and its `confidence` using a saved model."""
    scored = PipelineModel.load(model_folder).transform(_with_tokens(transactions))
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return scored.select(
        *transactions.columns, "predicted", confidence.alias("confidence")
    )


def _with_baseline(transactions: DataFrame, train: DataFrame) -> DataFrame:
    """Add a baseline `guess`: the most frequent training label for the description's first word.

    Unseen words fall back to the most frequent label overall.
    """
    first_word = F.upper(F.regexp_extract(or_empty("description"), r"\S+", 0))
    mode_label = F.min(F.struct(-F.col("count"), "label"))["label"].alias("guess")
    counts = train.groupBy(first_word.alias("first_word"), "label").count()
    global_mode = (
        counts.groupBy("label")
        .agg(F.sum("count").alias("count"))
        .agg(mode_label)
        .scalar()
    )
    mode_by_word = counts.groupBy("first_word").agg(mode_label)
    baseline = lookup_join(
        transactions.withColumn("first_word", first_word),
        mode_by_word,
        ["first_word"],
        "left",
    )
    return baseline.withColumn("guess", F.coalesce("guess", global_mode))


def categorize_transactions(
    lake: Lake, bronze: DataFrame, hash_buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Train on labelled transactions and predict a subcategory for every transaction.

    The report compares test accuracy with a first-word baseline.
    """
    label = F.col("label")
    examples = bronze.withColumn("label", F.nullif("subcategory", F.lit(""))).select(
        "seq",
        common.assign_split(label).alias("split"),
        label,
        "description",
        "category",
        "amount",
    )
    train = common.filter_split(examples, common.TRAIN)
    if train.isEmpty():
        scored = examples.selectExpr(
            "*", "string(NULL) AS predicted", "0D AS confidence"
        )
    else:
        model_folder = common.new_model_folder(lake, MODEL_NAME)
        train_classifier(train, hash_buckets).save(model_folder)
        scored = classify(examples, model_folder)
        common.report_test_score(
            lake,
            MODEL_NAME,
            model_folder,
            _with_baseline(scored, train),
            accuracy=F.col("predicted") == label,
            baseline_accuracy=F.col("guess") == label,
        )
    return scored.select("seq", "split", "label", "predicted", "confidence")
