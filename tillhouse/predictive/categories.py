"""Product category prediction from other product attributes.

Each product is represented by hashed features: its words, brand, material and price band. Each
feature votes for its most frequent category in the training set, with a weight that rises steeply
with its reliability. The model is a table with one row per feature, so neither the vocabulary nor
the set of categories has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize
from tillhouse.schema.warehouse import PRODUCT
from tillhouse.sources.lake import Lake

# Labelled products whose id is a multiple of this are held out to measure accuracy.
HOLDOUT_MODULUS = 5

# Pseudo-count of incorrect votes added to each feature, which down-weights rare features.
PRIOR_MISSES = 2

# High enough that one reliable feature outweighs many weak ones from a long description.
RELIABILITY_POWER = 6

_WORD = r"[\p{L}\p{M}\p{N}]+"


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return every product with its dataset split (`role`) and predicted category."""
    role = (
        F.when(F.trim("category") == "", "unlabelled")
        .when(F.col("id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    products = products.select(
        "id", "category", role.alias("role"), _hashed_features().alias("clues")
    )
    products = materialize(products, "clues")
    features = products.withColumn("clue", F.explode("clues"))
    predictions = (
        lookup_join(
            features.select("id", "clue"),
            _fit_feature_votes(features.filter("role = 'train'")),
        )
        .groupBy("id", "vote")
        .agg(F.sum("weight").alias("support"))
        .groupBy("id")
        .agg(F.max(F.struct("support", "vote"))["vote"].alias("predicted_category"))
    )
    return products.join(predictions, "id", "left").selectExpr(
        "id AS product_id", "category AS product_category", "role", "predicted_category"
    )


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product, primarily to fill in missing categories."""
    return suggest_categories(Lake(spark, data_dir).read(PRODUCT))


def _hashed_features() -> Column:
    """Return a product's distinct hashed features. A bias feature learns the majority class."""
    price_band = F.floor(F.log2(F.greatest("price", F.lit(0.01))))

    def hash_feature(namespace: str, *values: str | Column) -> Column:
        return F.xxhash64(F.lit(namespace), *values)

    def hash_words(column: str, *context: Column) -> Column:
        words = F.regexp_extract_all(F.lower(column), F.lit(_WORD), 0)
        return F.transform(words, lambda word: hash_feature(column, word, *context))

    attribute_features = F.array(
        hash_feature("any"),
        hash_feature("brand", "brand"),
        hash_feature("material", "material"),
        hash_feature("price", price_band),
    )
    word_features = (
        hash_words("name"),
        hash_words("name", price_band),
        hash_words("description"),
    )
    return F.array_distinct(F.concat(attribute_features, *word_features))


def _fit_feature_votes(features: DataFrame) -> DataFrame:
    """Return each feature with its most frequent category (`vote`) and that vote's `weight`."""
    reliability = F.max("count") / (F.sum("count") + PRIOR_MISSES)
    category_counts = features.groupBy("clue", "category").count()
    votes = category_counts.groupBy("clue").agg(
        F.max(F.struct("count", "category"))["category"].alias("vote"),
        F.pow(reliability, RELIABILITY_POWER).alias("weight"),
    )
    return materialize(votes, "votes")
