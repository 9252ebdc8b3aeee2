"""Propose corrections for sizes that were entered in the wrong field or unit."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.analytics.sizes import fit_allometric_curves
from treeline.functions.values import is_measured
from treeline.operators.combine import null_safe_join
from treeline.schemas import GIRTH, HEIGHT
from treeline.sources.datasets import load_register
from treeline.sources.scratch import materialize


def propose_size_corrections(
    records: DataFrame,
    outlier_factor: float = 2.5,
    fit_factor: float = 1.5,
    min_trees: int = 30,
) -> DataFrame:
    """Return size outliers that a common data entry error explains, with corrected values.

    A record is an outlier if its height deviates from the species' curve by more than a factor
    of `outlier_factor`. The candidate correction closest to the curve is proposed if it is within
    a factor of `fit_factor`. Curves fitted on fewer than `min_trees` trees are ignored.
    """
    girth, height = F.col(GIRTH), F.col(HEIGHT)
    candidates = {
        "swapped": (height, girth),
        "height_in_cm": (girth, height / 100),
        "girth_in_mm": (girth / 10, height),
    }
    best = F.least(
        *(
            _build_correction(error_type, *sizes)
            for error_type, sizes in candidates.items()
        )
    )
    curves = materialize(
        fit_allometric_curves(records).filter(F.col("trees") >= min_trees)
    )
    return (
        null_safe_join(
            records.filter(is_measured(GIRTH) & is_measured(HEIGHT)), curves, ["espece"]
        )
        .filter(_abs_log_residual(girth, height) > math.log(outlier_factor))
        .withColumn("best", best)
        .filter(F.col("best.misfit") <= math.log(fit_factor))
        .select("record_id", "espece", GIRTH, HEIGHT, "best.*")
        .drop("misfit")
    )


def size_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a corrected girth and height for records with swapped sizes or a wrong unit."""
    return propose_size_corrections(load_register(spark, data_dir))


def _abs_log_residual(girth: Column, height: Column) -> Column:
    return F.abs(F.log(height) - F.col("intercept") - F.col("slope") * F.log(girth))


def _build_correction(error_type: str, girth: Column, height: Column) -> Column:
    return F.struct(
        _abs_log_residual(girth, height).alias("misfit"),
        F.lit(error_type).alias("mistake"),
        girth.alias("proposed_girth"),
        height.alias("proposed_height"),
    )
