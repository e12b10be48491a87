"""The bias check: classes the model consistently under- or over-predicts.

Per class, the share of its weekly detail report rows with a positive median
residual; a class taught by more than one instructor with a share below 10% is
'low' and above 90% 'high'. When biased classes make up at least a tenth of all
classes, the model is refitted with the bias group as an extra factor. Every share
is compared in integers.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def positive_ratio(detail: DataFrame, digits: int = 9) -> DataFrame:
    """Detail rows, rows with ``mar > 0`` (after rounding) and their ratio, per class."""
    positive = F.round("mar", digits) > 0
    return (detail.groupBy("class_name")
            .agg(F.count(F.lit(1)).alias("detail_rows"),
                 F.count_if(positive).alias("positive_rows"))
            .withColumn("ratio", F.col("positive_rows") / F.col("detail_rows")))


def instructors_per_class(detail: DataFrame) -> DataFrame:
    return detail.groupBy("class_name").agg(
        F.count_distinct("instructor").alias("instructors"))


def biased_classes(detail: DataFrame, low: Fraction = Fraction(1, 10),
                   high: Fraction = Fraction(9, 10), digits: int = 9) -> DataFrame:
    """Classes with several instructors and a positive share below ``low`` or above ``high``."""
    profile = positive_ratio(detail, digits).join(instructors_per_class(detail), "class_name")
    pos, rows = F.col("positive_rows"), F.col("detail_rows")
    is_low = pos * low.denominator < rows * low.numerator
    is_high = pos * high.denominator > rows * high.numerator
    return (profile.where(F.col("instructors") > 1)
            .withColumn("bias", F.when(is_low, "low").when(is_high, "high"))
            .where(F.col("bias").isNotNull()).select("class_name", "bias"))


def adjustment_gate(detail: DataFrame, biased: DataFrame,
                    share: Fraction = Fraction(1, 10)) -> DataFrame:
    """One row: classes, low and high counts, and whether the model must be refitted."""
    rows = (detail.select("class_name", F.lit(None).cast("string").alias("bias"))
            .unionByName(biased.select("class_name", "bias")))
    counts = rows.agg(
        F.count_distinct(F.when(F.col("bias").isNull(), F.col("class_name"))).alias("classes"),
        F.count_if(F.col("bias") == "low").alias("low"),
        F.count_if(F.col("bias") == "high").alias("high"))
    gate = (F.col("low") + F.col("high")) * share.denominator >= F.col("classes") * share.numerator
    return counts.select(F.col("classes").cast("bigint"), F.col("low").cast("bigint"),
                         F.col("high").cast("bigint"), gate.alias("refit"))


def adjustment_groups(modelled: DataFrame, biased: DataFrame) -> DataFrame:
    """Label sessions 'Group1' (low class), 'Group2' (high class) or 'Group0'."""
    labels = biased.select("class_name", F.when(F.col("bias") == "low", "Group1")
                           .otherwise("Group2").alias("_label"))
    return (modelled.join(labels, "class_name", "left")
            .withColumn("adjustment_group", F.coalesce("_label", F.lit("Group0")))
            .drop("_label"))
