"""Canonicalize city names so that spelling variants do not split city and route aggregates."""

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoloom.functions import measures as m
from cargoloom.functions.names import (
    normalize_name,
    single_deletion_hashes,
    repair_encoding,
)
from cargoloom.operators import reports
from cargoloom.operators.skew import Lookup
from cargoloom.session import cut_lineage

# A name is treated as a variant only if the target name is at least this many times as frequent.
TYPO_FREQUENCY_RATIO = 5
# Minimum name lengths for typo matching. Substitutions and transpositions need longer names (e.g. Lyon vs. Laon).
MIN_TYPO_LENGTH = 4
MIN_SUBSTITUTION_LENGTH = 6

_REGION_COLUMNS = ["state", "country"]


def resolve_cities(shipments: DataFrame) -> DataFrame:
    """Return one row per origin or destination city_name, with its mention count and canonical_city.

    The resolution column describes how city_name differs from canonical_city:

    - 'canonical': no difference; this is the city's most frequent spelling.
    - 'respelled': differs in case, whitespace, accents, symbols or encoding, within the name's most frequent country.
    - 'typo': one deletion, insertion, substitution or transposition from a far more frequent name in the same state.
    - 'remark': adds a suffix after ' / ' to a far more frequent name in the same state.
    - 'placeholder': the name is 'nan' or has no letters, and maps to no city.
    """
    unpivot_expr = "stack(2, customer_city, customer_state, customer_country, order_city, order_state, order_country)"
    locations = cut_lineage(
        shipments.selectExpr(f"{unpivot_expr} AS (city_name, state, country)")
        .filter("city_name IS NOT NULL")
        .groupBy("city_name", *_REGION_COLUMNS)
        .agg(m.row_count("mentions"))
        .withColumns(
            {
                "key": _match_key_or_null("city_name"),
                "state": _match_key_or_null("state"),
                "country": _match_key_or_null("country"),
            }
        )
    )
    spellings = cut_lineage(_most_common_spellings(locations))
    return spellings.join(
        _find_spelling_variants(locations, spellings), "usual_name", "left"
    ).selectExpr(
        "city_name",
        "coalesce(meant_name, usual_name) AS canonical_city",
        """CASE WHEN key IS NULL THEN 'placeholder'
                WHEN meant_name IS NOT NULL THEN variant
                WHEN city_name = usual_name THEN 'canonical'
                ELSE 'respelled' END AS resolution""",
        "mentions",
    )


def _match_key_or_null(col_name: str) -> Column:
    """Return the normalized match key for a place name, or null for a placeholder."""
    return F.when(
        F.col(col_name) != "nan", F.nullif(normalize_name(F.col(col_name)), F.lit(""))
    )


def _most_common_spellings(locations: DataFrame) -> DataFrame:
    """Return each city_name with its key, mentions and usual_name (the key's top spelling in the name's main country).

    Spellings that never have a country inherit it from the most frequent spelling that does.
    """
    has_encoding_error = repair_encoding(F.col("city_name")) != F.col("city_name")
    sort_key = F.struct(
        -F.col("mentions"), has_encoding_error, F.length("city_name"), "city_name"
    )
    has_country = F.isnotnull("country")
    main_country = F.min_by(
        "country", F.when(has_country, F.struct(-F.col("mentions"), "country"))
    )
    fallback_country = F.min_by("country", F.when(has_country, sort_key)).over(
        Window.partitionBy("key")
    )
    preferred_name = F.min_by("city_name", sort_key).over(
        Window.partitionBy("key", "country")
    )
    return (
        locations.groupBy("key", "city_name", "country")
        .agg(*m.summed("mentions"))
        .groupBy("key", "city_name")
        .agg(main_country.alias("country"), *m.summed("mentions"))
        .withColumn("country", F.coalesce("country", fallback_country))
        .select(
            "city_name",
            "key",
            "mentions",
            F.when(F.isnotnull("key"), preferred_name).alias("usual_name"),
        )
    )


def _find_spelling_variants(locations: DataFrame, spellings: DataFrame) -> DataFrame:
    """Map each usual_name that is a variant of another name to its target (meant_name) and `variant` type.

    Blocking avoids an all-pairs comparison. Names in the same state share a block if they match in full, after
    a single-character deletion or without their suffix. Each is compared only with the block's most frequent name.
    A variant is never the target of another variant.
    """
    name_counts = (
        spellings.dropna()
        .groupBy("usual_name", "key")
        .agg(F.sum("mentions").alias("total"))
    )
    prefix = normalize_name(F.substring_index("usual_name", " / ", 1))
    blocking_keys = F.array_union(
        single_deletion_hashes(F.col("key")),
        F.array(F.xxhash64("key"), F.xxhash64(prefix)),
    )
    candidates = cut_lineage(
        locations.join(spellings.select("city_name", "usual_name"), "city_name")
        .select("usual_name", *_REGION_COLUMNS)
        .dropna()
        .distinct()
        .join(name_counts, "usual_name")
        .withColumn("own", F.struct("total", "usual_name", "key", prefix.alias("head")))
        .select(*_REGION_COLUMNS, "own", F.explode(blocking_keys).alias("form"))
    )
    most_frequent = candidates.groupBy(*_REGION_COLUMNS, "form").agg(
        F.max("own").alias("meant")
    )
    variant_type = F.when(F.col("own.head") == F.col("meant.key"), "remark").when(
        _is_typo("own.key", "meant.key"), "typo"
    )
    matches = cut_lineage(
        candidates.join(most_frequent.hint("merge"), [*_REGION_COLUMNS, "form"])
        .filter(F.col("meant.total") >= TYPO_FREQUENCY_RATIO * F.col("own.total"))
        .select(
            "own.usual_name",
            "meant.total",
            F.expr("meant.usual_name AS meant_name"),
            variant_type.alias("variant"),
        )
        .dropna()
    )
    return (
        matches.join(
            matches.selectExpr("usual_name AS meant_name"), "meant_name", "left_anti"
        )
        .groupBy("usual_name")
        .agg(F.max(F.struct("total", "meant_name", "variant")).alias("best"))
        .select("usual_name", "best.meant_name", "best.variant")
    )


def _is_typo(key_col: str, target_col: str) -> Column:
    """Check whether two keys are one edit or transposition apart. Names with different digits are distinct places."""

    def equal_by(transform: Callable[[str], Column]) -> Column:
        return transform(key_col) == transform(target_col)

    edit_distance = F.levenshtein(key_col, target_col, threshold=2)
    is_transposition = (edit_distance == 2) & equal_by(
        lambda name: F.array_sort(F.split(name, ""))
    )
    min_length = F.when(equal_by(F.length), MIN_SUBSTITUTION_LENGTH).otherwise(
        MIN_TYPO_LENGTH
    )
    has_same_digits = equal_by(lambda name: F.regexp_replace(name, r"\D", ""))
    return (
        ((edit_distance == 1) | is_transposition)
        & (F.length(key_col) >= min_length)
        & has_same_digits
    )


def aggregate_canonical_routes(
    shipments: DataFrame, resolved_cities: DataFrame
) -> DataFrame:
    """Return the line count, mean delivery days and sales per route, using canonical cities from `resolve_cities`.

    Lines are pre-aggregated by raw route, so only the partial aggregates are joined and re-aggregated.
    """
    city_lookup = Lookup(
        resolved_cities.select("city_name", "canonical_city").dropna(), ["city_name"]
    )
    routes = shipments.groupBy(*m.route_key()).agg(
        m.row_count("shipment_count"), m.total_sales(), *m.delivery_days_partials()
    )
    for city_col, other_city_col in permutations(("origin_city", "destination_city")):
        joined = city_lookup.join(
            routes.withColumnRenamed(city_col, "city_name"), spread_by=[other_city_col]
        )
        routes = joined.drop("city_name").withColumnRenamed("canonical_city", city_col)
    return reports.routes(routes)
