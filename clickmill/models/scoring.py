"""Binary outcome probabilities estimated with MLlib logistic regression."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, lit


def fit_probability(
    examples: DataFrame, features: Mapping[str, Column], label: Column
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the same features.

    An empty or single-class training set carries no signal about the features, so it yields a smoothed constant.
    """
    feature_cols = [feature.cast("double") for feature in features.values()]
    train_df = examples.select(
        label.cast("double"), array_to_vector(array(*feature_cols))
    ).toDF("label", "features")
    row_count, positive_count = train_df.agg(
        count("*"), count_if(F.col("label") > 0)
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(train_df)
    log_odds = sum(
        (col * float(weight) for col, weight in zip(feature_cols, model.coefficients)),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
