"""Fuzzy matching of hospital and city names missing from the lookups, and abstracts that use the corrected names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.operators.edit_distance import edit_distance_join
from wardbook.operators.joins import join_dimension
from wardbook.plans.facilities import (
    ORGANIZATION_KEY,
    encounter_facility,
    facility_registry,
)
from wardbook.quality.integrity import (
    NULL_PLACEHOLDER,
    summarize_organization_misses,
    find_site_misses,
)
from wardbook.sources.extracts import Extracts, Source, open_extracts
from wardbook.sources.scratch import materialize, materialize_with_metrics

CHARACTERS_PER_EDIT = 4

_MISS_KEYS = ["lookup", "raw_value"]
_LOOKUP_COLUMNS = {"facility": "organization_name", "city": "city"}


def get_lookup_names(tables: Extracts) -> DataFrame:
    """Return each ``listed_name`` in the ``facility`` and ``city`` lookups, with its facility id or county code."""
    hospitals = facility_registry(tables.hospitals).select(
        F.lit("facility"), "facility_name", "facility_id"
    )
    cities = tables.gazetteer.select(F.lit("city"), "city", "county_code")
    return (
        hospitals.union(cities)
        .toDF("lookup", "listed_name", "listed_code")
        .dropna(subset="listed_name")
    )


def find_fuzzy_matches(
    misses: DataFrame, lookup_names: DataFrame, max_distance: int
) -> DataFrame:
    """Left join ``misses`` to the ``lookup_names`` of the same lookup that are within ``max_distance`` edits.

    Names are compared in lower case with spaces collapsed. To allow for suffixes, as in "... Hospital East Wing",
    ``distance`` is the minimum over the full raw value and each prefix that ends before a space. ``place`` ranks
    the matches of each miss by distance, then by descending name length, then by name.
    """
    lookup_names, metrics = materialize_with_metrics(
        lookup_names.withColumn("name", _normalize_name("listed_name")),
        longest=F.max(F.length("name")),
    )
    prefixes = misses.select(
        *_MISS_KEYS,
        F.explode(
            _candidate_prefixes(
                _normalize_name("raw_value"), (metrics["longest"] or 0) + max_distance
            )
        ),
    )
    similar_pairs = edit_distance_join(
        prefixes.select("col"), lookup_names.select("name"), max_distance
    ).toDF("col", "name", "distance")
    rank_window = Window.partitionBy(*_MISS_KEYS).orderBy(
        "distance", F.length("listed_name").desc(), "listed_name"
    )
    matches = (
        prefixes.join(similar_pairs, "col")
        .join(lookup_names, ["lookup", "name"])
        .groupBy(*_MISS_KEYS, "listed_name", "listed_code")
        .agg(F.min("distance").alias("distance"))
        .withColumn("place", F.row_number().over(rank_window))
    )
    return misses.join(matches, _MISS_KEYS, "left")


def lookup_near_matches(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Suggest lookup entries for hospital and city names that are misspelt or have an extra suffix.

    In an abstract, these names get no facility number or the default county. Each row includes the number of
    affected encounters; see ``find_fuzzy_matches`` for the other columns.
    """
    tables = open_extracts(spark, source)
    misses = (
        summarize_organization_misses(tables)
        .where(F.col("raw_value") != NULL_PLACEHOLDER)
        .drop("source_count")
    )
    return find_fuzzy_matches(
        materialize(misses), get_lookup_names(tables), max_distance
    )


def select_confident_matches(matches: DataFrame) -> DataFrame:
    """Keep the top-ranked ``find_fuzzy_matches`` result for each miss, if it is safe to apply without review.

    The match must have a code and at least ``CHARACTERS_PER_EDIT`` characters per edit. It is rejected if a match
    with a different code has the same distance or a longer name, which would cover more of the raw value.
    """
    miss_window = Window.partitionBy(*_MISS_KEYS)
    name_length = F.length("listed_name")
    best = F.col("best")
    match_struct = F.struct("listed_code", "distance", name_length.alias("length"))
    is_tied_or_longer = (F.col("distance") == best["distance"]) | (
        name_length > best["length"]
    )
    is_conflicting = is_tied_or_longer & ~F.col("listed_code").eqNullSafe(
        best["listed_code"]
    )
    return (
        matches.withColumn("best", F.min_by(match_struct, "place").over(miss_window))
        .withColumn("rivals", F.count_if(is_conflicting).over(miss_window))
        .where("place = 1 AND rivals = 0 AND listed_code != ''")
        .where(CHARACTERS_PER_EDIT * F.col("distance") <= name_length)
        .drop("best", "rivals")
    )


def with_corrected_sites(tables: Extracts, max_distance: int = 2) -> Extracts:
    """Replace unmatched organization names and cities with their ``select_confident_matches`` result, if any.

    Any job that reads the returned extracts resolves those sites to their facility number and county.
    """
    misses = (
        find_site_misses(tables)
        .where(F.col("raw_value") != NULL_PLACEHOLDER)
        .select(*_MISS_KEYS)
        .distinct()
    )
    confident_matches = materialize(
        select_confident_matches(
            find_fuzzy_matches(
                materialize(misses), get_lookup_names(tables), max_distance
            )
        )
    )
    sites = tables.organizations
    for name, column in _LOOKUP_COLUMNS.items():
        corrections = confident_matches.where(F.col("lookup") == name).select(
            F.col("raw_value").alias(column), "listed_name"
        )
        sites = join_dimension(
            sites,
            corrections,
            column,
            spread_by=ORGANIZATION_KEY,
            key_source=tables.organizations,
        )
        sites = sites.withColumn(column, F.coalesce("listed_name", column)).select(
            tables.organizations.columns
        )
    return tables.replacing(organizations=materialize(sites))


def encounter_facility_mended(
    spark: SparkSession, source: Source, max_distance: int = 2
) -> DataFrame:
    """Run ``encounter_facility`` after correcting the hospital and city names that have a confident match."""
    return encounter_facility(
        spark, with_corrected_sites(open_extracts(spark, source), max_distance)
    )


def _normalize_name(column: str) -> Column:
    return F.regexp_replace(F.trim(F.lower(column)), " +", " ")


def _candidate_prefixes(value: Column, max_length: int) -> Column:
    """Return the value and each of its prefixes that ends before a space.

    The value is first truncated to ``max_length + 1`` characters, so an overlong one still exceeds ``max_length``.
    """
    truncated = F.left(value, F.lit(max_length + 1))
    word_counts = F.sequence(F.lit(1), F.size(F.split(truncated, " ")))
    return F.transform(
        word_counts,
        lambda count: F.call_function("substring_index", truncated, F.lit(" "), count),
    )
