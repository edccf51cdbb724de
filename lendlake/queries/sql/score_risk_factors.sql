SELECT * EXCLUDE (policy) FROM scores_by_policy WHERE policy = 'current'
