"""Predict a company's sector from its business summary with multinomial naive Bayes.

Feature hashing bounds the size of the model regardless of the size of the vocabulary.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorSlicer
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    lit,
    lower,
    md5,
    regexp_extract_all,
    upper,
    when,
)

from candlewick.operators.as_of import get_current_attributes
from candlewick.session import cached

# Appended to every document so the vocabulary is never empty. No real token has an underscore.
_BIAS_TOKEN = "_"

_NUM_HASH_FEATURES = 2**18


def classify_sectors(dimension: DataFrame) -> DataFrame:
    """Return a ``predicted_sector`` for every current company that has a business summary.

    A hash of the symbol holds out three sixteenths of the labelled companies as the TEST ``split``.
    The model is fitted on the TRAIN split only.
    """
    split = (
        when(coalesce("sector", lit("")) == "", "UNLABELLED")
        .when(md5("symbol") < "3", "TEST")
        .otherwise("TRAIN")
    )
    companies = (
        get_current_attributes(dimension, ["sector", "business_summary"])
        .filter(col("business_summary").isNotNull())
        .select(
            "symbol",
            split.alias("split"),
            "sector",
            _tokenize("business_summary").alias("words"),
        )
    )
    hashed = HashingTF(
        inputCol="words", outputCol="slots", numFeatures=_NUM_HASH_FEATURES
    ).transform(companies)
    with cached(hashed.filter(col("split") == "TRAIN")) as training_df:
        if training_df.isEmpty():
            null_sector = lit(None).cast("string")
            return companies.drop("words").withColumn("predicted_sector", null_sector)
        # Drop empty hash buckets: smoothing them would favour the sectors with the most text.
        term_counts = training_df.select(Summarizer.sum(col("slots"))).first()[0]
        nonzero_indices = term_counts.toArray().nonzero()[0].tolist()
        stages = [
            StringIndexer(inputCol="sector", outputCol="label"),
            VectorSlicer(
                inputCol="slots", outputCol="features", indices=nonzero_indices
            ),
            NaiveBayes(),
        ]
        label_indexer, slicer, classifier = (
            Pipeline(stages=stages).fit(training_df).stages
        )

    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_sector", labels=label_indexer.labels
    )
    predictions = label_decoder.transform(
        classifier.transform(slicer.transform(hashed))
    )
    return predictions.select("symbol", "split", "sector", "predicted_sector")


def _tokenize(column_name: str) -> Column:
    case_folded = lower(upper(column_name))
    return array_append(
        regexp_extract_all(case_folded, lit(r"[\p{L}\p{N}]+"), 0), _BIAS_TOKEN
    )
