"""Course-platform jobs over the ``lms_*`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.operators import lms
from vitrina.session import read_table


def lms_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated primary keys across the platform tables."""
    return lms.union_all(
        lms.key_violations(read_table(spark, folder, t), t, k) for t, k in lms.PRIMARY_KEYS
    )


def lms_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """References that point at no parent row."""
    return lms.union_all(
        lms.orphan_references(read_table(spark, folder, child), col, read_table(spark, folder, parent), key,
                              f"{child}.{col}")
        for child, col, parent, key in lms.FOREIGN_KEYS
    )


def course_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Steps of each course in order."""
    return lms.course_outline(read_table(spark, folder, "lms_chapter_links"), read_table(spark, folder, "lms_steps"))


def resolve_step_content(spark: SparkSession, folder: str) -> DataFrame:
    """Step payloads with subtype status."""
    return lms.resolve_step_content(read_table(spark, folder, "lms_steps"), read_table(spark, folder, "lms_step_content"))


def _graded(spark, folder, keep=()):
    return lms.grade_answers(
        read_table(spark, folder, "lms_answers"), read_table(spark, folder, "lms_options"),
        read_table(spark, folder, "lms_questions"), keep,
    )


def grade_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every answer graded by option or by text."""
    return _graded(spark, folder)


def question_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Answer and correctness counts per question."""
    return lms.question_stats(_graded(spark, folder))


def user_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Answered and solved questions per learner and test."""
    return lms.user_test_scores(_graded(spark, folder), read_table(spark, folder, "lms_questions"))


def learner_course_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each learner has come in each course."""
    return lms.learner_course_progress(
        _graded(spark, folder, ["answered_at"]), course_outline(spark, folder), resolve_step_content(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LMS_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value,
               CASE WHEN {k} IS NULL THEN 'null' ELSE 'repeated' END AS problem, CAST(count(*) AS BIGINT) AS rows
        FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) >= 2"""
    for t, k in lms.PRIMARY_KEYS
)

LMS_ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{col}' AS reference, CAST({col} AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows
        FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)
        GROUP BY {col}"""
    for c, col, p, k in lms.FOREIGN_KEYS
)

COURSE_OUTLINE_SQL = """
WITH ch AS (SELECT course_id, chapter_id, min(order_num) AS chapter_order, coalesce(bool_or(is_demo), false) AS is_demo
            FROM lms_chapter_links GROUP BY 1, 2)
SELECT ch.course_id,
       CAST(row_number() OVER (PARTITION BY ch.course_id ORDER BY chapter_order, ch.chapter_id, s.order_num, s.id) AS BIGINT) AS position,
       ch.chapter_id, chapter_order, s.id AS step_id, s.order_num AS step_order, s.step_type, ch.is_demo
FROM ch JOIN lms_steps s ON s.chapter_id = ch.chapter_id
"""

RESOLVE_STEP_CONTENT_SQL = """
WITH j AS (
  SELECT s.id AS step_id, s.step_type, c.kind, c.content, c.video_url, c.direction, c.author, c.test_question_id,
         coalesce(c.kind = s.step_type, false) AS m
  FROM lms_steps s LEFT JOIN lms_step_content c ON c.step_id = s.id),
a AS (
  SELECT step_id, step_type, count(kind) AS n, count(*) FILTER (WHERE m) AS k,
         any_value(content) FILTER (WHERE m) AS content, any_value(video_url) FILTER (WHERE m) AS video_url,
         any_value(direction) FILTER (WHERE m) AS direction, any_value(author) FILTER (WHERE m) AS author,
         any_value(test_question_id) FILTER (WHERE m) AS test_question_id
  FROM j GROUP BY 1, 2)
SELECT step_id, step_type,
       CASE WHEN k = 1 THEN 'ok' WHEN k > 1 THEN 'repeated' WHEN n = 0 THEN 'missing' ELSE 'wrong_kind' END AS status,
       CASE WHEN k = 1 THEN content END AS content, CASE WHEN k = 1 THEN video_url END AS video_url,
       CASE WHEN k = 1 THEN direction END AS direction, CASE WHEN k = 1 THEN author END AS author,
       CASE WHEN k = 1 THEN test_question_id END AS test_question_id
FROM a
"""

GRADE_ANSWERS_SQL = """
SELECT a.id, a.user_id, a.question_id,
       CASE WHEN a.answer_option_id IS NOT NULL THEN 'option'
            WHEN q.correct_answer_text IS NOT NULL THEN 'text' END AS graded_by,
       CASE WHEN a.answer_option_id IS NOT NULL THEN CASE WHEN o.question_id = a.question_id THEN o.is_correct END
            WHEN q.correct_answer_text IS NOT NULL THEN a.answer_text = q.correct_answer_text END AS is_correct
FROM lms_answers a
LEFT JOIN lms_options o ON o.id = a.answer_option_id
LEFT JOIN lms_questions q ON q.id = a.question_id
"""

QUESTION_STATS_SQL = "WITH g AS (" + GRADE_ANSWERS_SQL + """)
SELECT question_id, CAST(count(*) AS BIGINT) AS answers, CAST(count(DISTINCT user_id) AS BIGINT) AS learners,
       CAST(count(is_correct) AS BIGINT) AS graded, CAST(count(*) FILTER (WHERE is_correct) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE is_correct) AS DOUBLE) / NULLIF(count(is_correct), 0) AS correct_rate
FROM g GROUP BY question_id
"""

USER_TEST_SCORES_SQL = "WITH g AS (" + GRADE_ANSWERS_SQL + """)
SELECT g.user_id, q.test_id, CAST(count(DISTINCT g.question_id) AS BIGINT) AS answered,
       CAST(count(DISTINCT CASE WHEN g.is_correct THEN g.question_id END) AS BIGINT) AS solved,
       CAST(count(DISTINCT CASE WHEN g.is_correct THEN g.question_id END) AS DOUBLE) / count(DISTINCT g.question_id) AS score
FROM g JOIN lms_questions q ON q.id = g.question_id WHERE q.test_id IS NOT NULL
GROUP BY 1, 2
"""

LEARNER_COURSE_PROGRESS_SQL = "WITH g AS (" + GRADE_ANSWERS_SQL + "), outline AS (" + COURSE_OUTLINE_SQL + """),
resolved AS (""" + RESOLVE_STEP_CONTENT_SQL + """),
tests AS (SELECT course_id, step_id, position, test_question_id, count(*) OVER (PARTITION BY course_id) AS test_steps
          FROM outline JOIN resolved USING (step_id) WHERE status = 'ok' AND test_question_id IS NOT NULL)
SELECT g.user_id, t.course_id, any_value(t.test_steps) AS test_steps, count(DISTINCT t.step_id) AS answered_steps,
       count(DISTINCT t.step_id) FILTER (WHERE g.is_correct) AS solved_steps,
       CAST(count(DISTINCT t.step_id) FILTER (WHERE g.is_correct) AS DOUBLE) / any_value(t.test_steps) AS progress,
       max(t.position) AS furthest_position, max(a.answered_at) AS last_answer_at
FROM g JOIN lms_answers a USING (id) JOIN tests t ON t.test_question_id = g.question_id
GROUP BY 1, 2
"""
