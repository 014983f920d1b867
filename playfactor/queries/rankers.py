"""Queries that evaluate and compare ranked lists from other recommenders."""

from pyspark.sql import DataFrame, SparkSession

from playfactor.operators import rankers
from playfactor.operators.plays import distinct_pairs, union_with_label
from playfactor.queries.common_sql import HAS_IDS, SPLITS
from playfactor.sources.folder import DataFolder

_ENTRIES = """
rankers AS (SELECT DISTINCT ranker FROM ranked_lists),
entries AS (
    SELECT ranker, user_id, unnest(recommendations).track_id AS track_id,
           generate_subscripts(recommendations, 1) AS pos
    FROM ranked_lists
)"""

# CTEs that compute average precision per held-out user and ranker.
_EVALUATION_CTES = f"""{SPLITS},{_ENTRIES},
truth AS (SELECT DISTINCT split, user_id, track_id FROM splits WHERE split <> 'train' AND {HAS_IDS}),
hits AS (
    SELECT split, ranker, user_id,
           row_number() OVER (PARTITION BY split, ranker, user_id ORDER BY pos) / pos AS precision
    FROM entries JOIN truth USING (user_id, track_id)
),
judged AS (
    SELECT split, ranker, user_id, tracks, coalesce(sum(precision), 0) / len(tracks) AS ap
    FROM (SELECT split, user_id, list(track_id ORDER BY track_id) AS tracks FROM truth GROUP BY split, user_id)
    CROSS JOIN rankers LEFT JOIN hits USING (split, ranker, user_id)
    GROUP BY split, ranker, user_id, tracks
)"""


def pair_lists_with_truth(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join each test user's recommendations to their ground truth tracks and compute average precision."""
    data = DataFolder(spark, data_folder)
    return rankers.lists_beside_truth(
        data.read("ranked_lists"), distinct_pairs(data.read("plays_test"))
    )


PAIR_LISTS_WITH_TRUTH_SQL = f"""
WITH {_EVALUATION_CTES}
SELECT ranker, user_id, coalesce([entry.track_id FOR entry IN recommendations], []) AS predicted,
       tracks AS truth, ap AS average_precision
FROM judged LEFT JOIN ranked_lists USING (ranker, user_id) WHERE split = 'test'
"""


def score_ranked_lists(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each ranker's mean average precision on the validation and test splits."""
    data = DataFolder(spark, data_folder)
    ranked_lists = data.read("ranked_lists")
    scores_by_split = {
        split: rankers.score_rankers(
            ranked_lists, distinct_pairs(data.read(f"plays_{split}"))
        )
        for split in ("validation", "test")
    }
    return union_with_label(scores_by_split, "split").select(
        "ranker", "split", "users", "served_users", "mean_ap"
    )


SCORE_RANKED_LISTS_SQL = f"""
WITH {_EVALUATION_CTES}
SELECT ranker, split, count(*) AS users, count(*) FILTER (len(recommendations) > 0) AS served_users,
       avg(ap) AS mean_ap
FROM judged LEFT JOIN ranked_lists USING (ranker, user_id) GROUP BY ranker, split
"""


def compare_rankers_paired(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare rankers using paired per-user differences in average precision on the test split."""
    data = DataFolder(spark, data_folder)
    return rankers.paired_comparison(
        data.read("ranked_lists"), distinct_pairs(data.read("plays_test"))
    )


COMPARE_RANKERS_PAIRED_SQL = f"""
WITH {_EVALUATION_CTES}
SELECT a.ranker AS ranker_a, b.ranker AS ranker_b, count(*) AS users,
       count(*) FILTER (a.ap - b.ap > 1e-9) AS a_wins, count(*) FILTER (a.ap - b.ap < -1e-9) AS b_wins,
       avg(a.ap - b.ap) AS mean_difference, stddev_samp(a.ap - b.ap) / sqrt(count(*)) AS standard_error
FROM judged a JOIN judged b USING (split, user_id) WHERE split = 'test' AND a.ranker < b.ranker
GROUP BY a.ranker, b.ranker
"""


def ranker_list_overlap(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean Jaccard similarity of the top 10 and top 500 tracks for each pair of rankers."""
    return rankers.list_overlap(DataFolder(spark, data_folder).read("ranked_lists"))


RANKER_LIST_OVERLAP_SQL = f"""
WITH {_ENTRIES},
heads AS (
    SELECT k, ranker, user_id, list(DISTINCT track_id) AS head
    FROM entries JOIN (VALUES (10), (500)) cutoffs(k) ON pos <= k WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT k, a.ranker AS ranker_a, b.ranker AS ranker_b, count(*) AS users,
       sum(len(list_intersect(a.head, b.head)))::BIGINT AS shared_tracks,
       avg(len(list_intersect(a.head, b.head)) / list_unique(a.head || b.head)) AS mean_jaccard
FROM heads a JOIN heads b USING (k, user_id) WHERE a.ranker < b.ranker GROUP BY ALL
"""


def catalog_coverage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each ranker's catalog coverage and the Gini coefficient of its track exposure."""
    data = DataFolder(spark, data_folder)
    return rankers.catalog_coverage(
        data.read("ranked_lists"), data.read("track_metadata")
    )


CATALOG_COVERAGE_SQL = f"""
WITH {_ENTRIES},
exposures AS (
    SELECT ranker, count(DISTINCT user_id) AS exposure, count(*) OVER (PARTITION BY ranker) AS n,
           row_number() OVER (PARTITION BY ranker ORDER BY count(DISTINCT user_id)) AS i
    FROM rankers CROSS JOIN (SELECT DISTINCT track_id FROM track_metadata)
    LEFT JOIN entries USING (ranker, track_id) GROUP BY ranker, track_id
)
SELECT ranker, count(*) FILTER (exposure > 0) AS shown_tracks, shown_tracks / max(n) AS coverage,
       coalesce(sum(exposure), 0)::BIGINT AS total_exposure,
       sum((2 * i - n - 1) * exposure) / nullif(max(n) * total_exposure, 0) AS gini
FROM rankers LEFT JOIN exposures USING (ranker) GROUP BY ranker
"""


def exposure_by_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each tag's share of a ranker's recommendations to its share of the test ground truth."""
    data = DataFolder(spark, data_folder)
    ground_truth = distinct_pairs(data.read("plays_test"))
    return rankers.tag_exposure(
        data.read("ranked_lists"), ground_truth, data.read("track_tags")
    )


EXPOSURE_BY_TAG_SQL = f"""
WITH {_ENTRIES},
tags AS (SELECT DISTINCT track_id, lower(trim(tag, ' ')) AS tag FROM track_tags WHERE trim(tag, ' ') <> ''),
truth AS (SELECT DISTINCT user_id, track_id FROM plays_test WHERE {HAS_IDS}),
pairs AS (
    SELECT DISTINCT ranker, user_id, track_id, true AS listed FROM entries
    WHERE track_id IS NOT NULL AND user_id IN (SELECT user_id FROM truth)
    UNION ALL SELECT ranker, user_id, track_id, false FROM rankers, truth
),
totals AS (SELECT ranker, count_if(listed) AS all_listed, count_if(NOT listed) AS all_true FROM pairs GROUP BY ranker)
SELECT ranker, tag, count(*) FILTER (listed) AS listed_pairs, count(*) FILTER (NOT listed) AS truth_pairs,
       listed_pairs / nullif(all_listed, 0) / (nullif(truth_pairs, 0) / all_true) AS exposure_ratio
FROM pairs JOIN tags USING (track_id) JOIN totals USING (ranker) GROUP BY ranker, tag, all_listed, all_true
"""
