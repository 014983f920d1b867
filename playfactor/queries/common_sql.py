"""DuckDB CTEs and expressions shared by the reference SQL queries."""

HAS_IDS = "user_id IS NOT NULL AND track_id IS NOT NULL"

DOT = "list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[])"

SPLITS = """
splits AS (
    SELECT 'train' AS split, user_id, count, track_id FROM plays_train
    UNION ALL SELECT 'validation', user_id, count, track_id FROM plays_validation
    UNION ALL SELECT 'test', user_id, count, track_id FROM plays_test
)"""

HELD_OUT_USERS = """
held_out_users AS (
    SELECT user_id FROM plays_validation WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM plays_test WHERE user_id IS NOT NULL
)"""

PLAYED_TRACKS = f"""
heard AS (SELECT DISTINCT user_id, track_id FROM plays_train WHERE {HAS_IDS} AND count > 0)"""


def scored(users_table: str) -> str:
    """Build the ``scored`` CTE: every model track's score and rank (``pos``) per model user in ``users_table``."""
    return f"""
scored AS (
    SELECT user_id, track_id, t.id, {DOT} AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY {DOT} DESC, t.id)::INT AS pos
    FROM user_factors u, track_factors t
    WHERE user_id IN (SELECT user_id FROM {users_table})
)"""


# CTEs for the saved model's top 500 recommendations per test user, their hits and per-user metrics.
EVALUATION_CTES = f"""
truth AS (
    SELECT DISTINCT user_id, track_id FROM plays_test
    WHERE user_id IN (SELECT user_id FROM user_factors) AND track_id IN (SELECT track_id FROM track_factors)
),{scored("truth")},
lists AS (SELECT * FROM scored WHERE pos <= 500),
hits AS (
    SELECT user_id, track_id, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) / pos AS precision
    FROM lists JOIN truth USING (user_id, track_id)
),
judged AS (
    SELECT user_id, count(*) AS truth_size, count(pos) AS hits, coalesce(sum(precision), 0) / count(*) AS ap
    FROM truth LEFT JOIN hits USING (user_id, track_id) GROUP BY user_id
)"""
