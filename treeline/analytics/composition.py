"""Species composition by district: top species, diversity indexes and a drill-down cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treeline.functions.values import has_plausible_height, is_non_empty
from treeline.operators.combine import null_safe_join
from treeline.operators.ranking import most_frequent_first, top_k_per_group
from treeline.reports.summary import mean_height, summarise
from treeline.schemas import HEIGHT
from treeline.sources.datasets import load_register

CUBE_DIMENSIONS = ("arrondissement", "domanialite", "stadedeveloppement")


def top_species_by_district(records_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent species in each district, with their share of its trees."""
    counts_df = records_df.groupBy("arrondissement", "espece").agg(
        F.count("*").alias("trees")
    )
    totals_df = counts_df.groupBy("arrondissement").agg(F.sum("trees").alias("total"))
    sort_order = most_frequent_first("trees", "espece")
    top_species_df = top_k_per_group(
        counts_df, ["arrondissement"], sort_order, k, "species_rank"
    )
    share = (F.col("trees") / F.col("total")).alias("share")
    return null_safe_join(top_species_df, totals_df, ["arrondissement"]).select(
        "arrondissement", "species_rank", "espece", "trees", share
    )


def cube(records_df: DataFrame) -> DataFrame:
    """Compute counts, distinct species and mean plausible height for every grouping set.

    `rolled_up` is a bitmask of the omitted dimensions, with the first dimension as the most
    significant bit. Rows are pre-aggregated before being expanded into the eight grouping sets.
    """
    cleaned_df = records_df.withColumn(
        HEIGHT, F.when(has_plausible_height(), F.col(HEIGHT))
    )
    sum_columns = ("total_trees", "remarkable_trees", "measured_trees", "height_sum")
    cube_df = (
        summarise(cleaned_df, [*CUBE_DIMENSIONS, "espece"])
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("espece").alias("species"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    return cube_df.select(
        "rolled_up", *CUBE_DIMENSIONS, *sum_columns[:2], "species", mean_height()
    )


def compute_diversity_indexes(records_df: DataFrame) -> DataFrame:
    """Compute Shannon and Simpson indexes and the top taxon and genus shares per district.

    Both indexes are expressed as sums over taxon counts, so they roll up from taxon to genus
    to district without computing district totals first.
    """
    identified_df = records_df.filter(is_non_empty("genre") & is_non_empty("espece"))
    taxon_counts_df = identified_df.groupBy("arrondissement", "genre", "espece").count()
    n = F.col("count")
    genus_stats_df = taxon_counts_df.groupBy("arrondissement", "genre").agg(
        F.sum(n).alias("trees"),
        F.count("*").alias("taxa"),
        F.max(n).alias("top_taxon"),
        F.sum(n * F.log(n)).alias("n_log_n"),
        F.sum(F.pow(n, 2)).alias("n_squared"),
    )
    total = F.sum("trees")
    shannon = F.when(
        F.sum("taxa") > 1, F.log(total) - F.sum("n_log_n") / total
    ).otherwise(0.0)
    return genus_stats_df.groupBy("arrondissement").agg(
        total.alias("trees"),
        F.sum("taxa").alias("taxa"),
        shannon.alias("shannon"),
        (1 - F.sum("n_squared") / F.pow(total, 2)).alias("simpson"),
        (F.max("top_taxon") / total).alias("top_taxon_share"),
        (F.max("trees") / total).alias("top_genus_share"),
    )


def top_species_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent species in each district, with their shares."""
    return top_species_by_district(load_register(spark, data_dir))


def inventory_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean height by district, land category and growth stage, with subtotals."""
    return cube(load_register(spark, data_dir))


def district_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's diversity indexes and the shares of its top taxon and genus."""
    return compute_diversity_indexes(load_register(spark, data_dir))
