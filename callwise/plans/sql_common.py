"""SQL fragments shared by the SQL statements of the jobs' results (DuckDB dialect, tables as views)."""

# Curated contacts: per contact_id, the row with the greatest loaded_at.
CURATED_CTE = """
curated AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY contact_id ORDER BY loaded_at DESC) AS rn
        FROM contact_log
    ) WHERE rn = 1
),
labelled AS (
    SELECT *, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label FROM curated
)"""

# Logged scores without repeats, labelled from the curated contacts.
SCORED_CTE = CURATED_CTE + """,
scores AS (
    SELECT DISTINCT ON (contact_id, model) contact_id, model, model_version, score FROM model_scores
),
scored AS (
    SELECT s.model, s.model_version, s.contact_id, s.score, l.label
    FROM scores s JOIN labelled l USING (contact_id)
)"""
