"""One spelling for each complaint type, so that counts by type miss no request.

The same type arrives in other case, with stray spaces or signs, and in other languages. Scores
only count types exactly as listed; these functions find what else belongs to them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipscope.operators.complaints import COMPLAINT_TYPE_COUNTS_SQL, COMPLAINTS_LATEST_STATE_SQL, NOISE_TYPES, STREET_CONDITION

# French and Spanish words in complaint types, and the English ones they stand for.
TRANSLATIONS = {
    "bruit": "noise", "résidentiel": "residential", "véhicule": "vehicle", "rue": "street", "trottoir": "sidewalk", "état": "condition",
    "ruido": "noise", "residencial": "residential", "comercial": "commercial", "vehículo": "vehicle", "calle": "street", "acera": "sidewalk", "condición": "condition",
}


def spelling_key(complaint_type: Column, translations: Mapping[str, str] = TRANSLATIONS) -> Column:
    """The words of a type in lower case and one language; equal for all its spellings."""
    words = F.regexp_extract_all(F.lower(complaint_type), F.lit(r"[\p{L}\p{N}]+"), 0)
    if not translations:
        return F.array_join(words, " ")
    known = F.create_map(*[F.lit(w) for pair in translations.items() for w in pair])
    return F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(known, w), w)), " ")


def standard_types(type_counts: DataFrame, translations: Mapping[str, str] = TRANSLATIONS, preferred: tuple[str, ...] = (*NOISE_TYPES, STREET_CONDITION)) -> DataFrame:
    """(complaint_type, requests, standard_type) for every spelling that occurs.

    The standard is the ``preferred`` spelling where there is one, else the most frequent, of
    equally frequent ones the last in code-point order. A missing type has no row.
    """
    listed = type_counts.sparkSession.createDataFrame([(t, 0) for t in preferred], "complaint_type string, requests long")
    types = type_counts.select("complaint_type", "requests").where("complaint_type is not null").unionByName(listed).groupBy("complaint_type").agg(F.sum("requests").alias("requests"))
    types = types.withColumn("_key", spelling_key(F.col("complaint_type"), translations))
    rank = F.struct(F.col("complaint_type").isin(*preferred), "requests", "complaint_type")
    standard = types.groupBy("_key").agg(F.max_by("complaint_type", rank).alias("standard_type"))
    return types.where("requests > 0").join(standard, "_key").select("complaint_type", "requests", "standard_type")


def type_suggestions(type_counts: DataFrame, translations: Mapping[str, str] = TRANSLATIONS) -> DataFrame:
    """(complaint_type, requests, suggested_type) for every spelling that is not the standard one."""
    found = standard_types(type_counts, translations).where("complaint_type <> standard_type")
    return found.withColumnRenamed("standard_type", "suggested_type")


def with_standard_types(type_counts: DataFrame, standard: DataFrame) -> DataFrame:
    """Counts by ZIP and type with each type in its standard spelling; several rows may then share one."""
    spelling = standard.select("complaint_type", "standard_type")
    return type_counts.join(spelling, "complaint_type", "left").select("zip_code", F.coalesce("standard_type", "complaint_type").alias("complaint_type"), "requests")


_PREFERRED = ", ".join(f"'{t}'" for t in (*NOISE_TYPES, STREET_CONDITION))
_KNOWN = ", ".join(f"'{word}': '{meaning}'" for word, meaning in TRANSLATIONS.items())
STANDARD_TYPES_SQL = f"""
SELECT * FROM (SELECT complaint_type, requests, first_value(complaint_type) OVER (PARTITION BY spelling ORDER BY complaint_type IN ({_PREFERRED}) DESC, requests DESC, complaint_type DESC) AS standard_type
FROM (SELECT complaint_type, count(unique_key) AS requests,
             list_transform(regexp_extract_all(lower(complaint_type), '[\\p{{L}}\\p{{N}}]+'), lambda w: coalesce(MAP {{{_KNOWN}}}[w], w)) AS spelling
      FROM (SELECT unique_key, complaint_type FROM ({COMPLAINTS_LATEST_STATE_SQL}) l UNION ALL SELECT NULL, unnest([{_PREFERRED}])) u
      WHERE complaint_type IS NOT NULL GROUP BY complaint_type) t) r WHERE requests > 0
"""
TYPE_SUGGESTIONS_SQL = f"SELECT complaint_type, requests, standard_type AS suggested_type FROM ({STANDARD_TYPES_SQL}) s WHERE complaint_type <> standard_type"
SCORES_OF_ALL_SPELLINGS_SQL = f"""
WITH c AS (SELECT zip_code, coalesce(standard_type, c.complaint_type) AS complaint_type, c.requests FROM ({COMPLAINT_TYPE_COUNTS_SQL}) c LEFT JOIN ({STANDARD_TYPES_SQL}) s ON c.complaint_type = s.complaint_type),
n AS (SELECT zip_code, CAST(sum(requests) FILTER (complaint_type IN ({_PREFERRED}) AND complaint_type <> '{STREET_CONDITION}') AS BIGINT) AS noise_count,
             CAST(sum(requests) FILTER (complaint_type = '{STREET_CONDITION}') AS BIGINT) AS street_condition_count
      FROM c WHERE zip_code IS NOT NULL GROUP BY zip_code)
SELECT *, 1.0e0 / noise_count AS quiet_community, 1.0e0 / street_condition_count AS good_street_condition
FROM n WHERE noise_count IS NOT NULL OR street_condition_count IS NOT NULL
"""
