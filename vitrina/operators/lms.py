"""Course-platform model: key checks, course outline, step content, grading.

The platform's entity model declares primary and foreign keys but the data
is loaded without constraints, so the checks here find what the database
would have refused.  The outline and grading follow the declared
relationships.  These tables describe a fixed catalogue (courses, chapters,
steps, questions); only answers grow with use.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.money import ratio
from vitrina.operators.joins import balanced_join

# (table, key column) for every primary key checked.
PRIMARY_KEYS = (
    ("lms_chapter_links", "id"),
    ("lms_steps", "id"),
    ("lms_step_content", "step_id"),
    ("lms_questions", "id"),
    ("lms_options", "id"),
    ("lms_answers", "id"),
)

# (child table, column, parent table, parent key) for every reference checked.
FOREIGN_KEYS = (
    ("lms_step_content", "step_id", "lms_steps", "id"),
    ("lms_step_content", "test_question_id", "lms_questions", "id"),
    ("lms_options", "question_id", "lms_questions", "id"),
    ("lms_answers", "question_id", "lms_questions", "id"),
    ("lms_answers", "answer_option_id", "lms_options", "id"),
)


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Repeated and null primary keys of one table, from one aggregation:
    null keys form one group (problem ``null``), other groups of two or
    more rows are ``repeated``."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count("*").alias("rows"))
    null_key = F.col("key_value").isNull()
    return counts.where(null_key | (F.col("rows") >= 2)).select(
        F.lit(table).alias("table_name"),
        F.col("key_value").cast("bigint").alias("key_value"),
        F.when(null_key, F.lit("null")).otherwise(F.lit("repeated")).alias("problem"),
        "rows",
    )


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      label: str) -> DataFrame:
    """Non-null child values with no parent row, with how many rows use each."""
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_value")).agg(
        F.count("*").alias("rows")
    )
    parents = parent.select(F.col(parent_key).alias("missing_value"))
    return values.join(parents, "missing_value", "left_anti").select(
        F.lit(label).alias("reference"), F.col("missing_value").cast("bigint").alias("missing_value"), "rows"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def course_outline(links: DataFrame, steps: DataFrame) -> DataFrame:
    """Steps of each course in chapter and step order, with the demo flag."""
    chapters = links.groupBy("course_id", "chapter_id").agg(
        F.min("order_num").alias("chapter_order"),
        F.coalesce(F.max("is_demo"), F.lit(False)).alias("is_demo"),
    )
    s = steps.select(
        F.col("id").alias("step_id"), "chapter_id", F.col("order_num").alias("step_order"), "step_type"
    )
    joined = chapters.join(s, "chapter_id")
    # Partitioned by course; course size is bounded by the fixed catalogue.
    w = Window.partitionBy("course_id").orderBy("chapter_order", "chapter_id", "step_order", "step_id")
    return joined.select(
        "course_id", F.row_number().over(w).cast("bigint").alias("position"), "chapter_id",
        "chapter_order", "step_id", "step_order", "step_type", "is_demo",
    )


PAYLOAD = ("content", "video_url", "direction", "author", "test_question_id")


def resolve_step_content(steps: DataFrame, content: DataFrame) -> DataFrame:
    """One row per step with its payload and an ok/missing/wrong_kind/repeated status."""
    s = steps.select(F.col("id").alias("step_id"), "step_type")
    c = content.select("step_id", "kind", *PAYLOAD)
    joined = s.join(c, "step_id", "left")
    match = F.col("kind") == F.col("step_type")
    agg = joined.groupBy("step_id", "step_type").agg(
        F.count("kind").alias("_rows"),
        F.count_if(F.coalesce(match, F.lit(False))).alias("_matches"),
        F.first(F.when(match, F.struct(*PAYLOAD)), ignorenulls=True).alias("_p"),
    )
    status = (
        F.when(F.col("_matches") == 1, F.lit("ok"))
        .when(F.col("_matches") > 1, F.lit("repeated"))
        .when(F.col("_rows") == 0, F.lit("missing"))
        .otherwise(F.lit("wrong_kind"))
    )
    ok = F.col("_matches") == 1
    return agg.select(
        "step_id", "step_type", status.alias("status"),
        *[F.when(ok, F.col("_p").getField(p)).alias(p) for p in PAYLOAD],
    )


def grade_answers(answers: DataFrame, options: DataFrame, questions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each answer graded by its option's flag or by exact text equality.

    ``keep`` names further columns of ``answers`` to return.
    """
    o = options.select(
        F.col("id").alias("_opt_id"), F.col("question_id").alias("_opt_q"), F.col("is_correct").alias("_opt_ok")
    )
    q = questions.select(F.col("id").alias("_q_id"), "correct_answer_text")
    a = answers.select("id", "user_id", "question_id", "answer_text", "answer_option_id", *keep)
    j = a.join(o, a.answer_option_id == o._opt_id, "left").join(q, a.question_id == q._q_id, "left")
    has_option = F.col("answer_option_id").isNotNull()
    graded_by = (
        F.when(has_option, F.lit("option"))
        .when(F.col("correct_answer_text").isNotNull(), F.lit("text"))
    )
    is_correct = (
        F.when(has_option, F.when(F.col("_opt_q") == F.col("question_id"), F.col("_opt_ok")))
        .when(F.col("correct_answer_text").isNotNull(), F.col("answer_text") == F.col("correct_answer_text"))
    )
    return j.select("id", "user_id", "question_id", graded_by.alias("graded_by"), is_correct.alias("is_correct"), *keep)


def question_stats(graded: DataFrame) -> DataFrame:
    """Answers, learners, graded and correct answers and rate per question."""
    agg = graded.groupBy("question_id").agg(
        F.count("*").alias("answers"),
        F.count_distinct("user_id").alias("learners"),
        F.count("is_correct").alias("graded"),
        F.count_if(F.col("is_correct")).alias("correct"),
    )
    return agg.select(
        "question_id", "answers", "learners", "graded", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("graded").cast("double")).alias("correct_rate"),
    )


def user_test_scores(graded: DataFrame, questions: DataFrame) -> DataFrame:
    """Questions answered and solved per learner and test."""
    q = questions.where(F.col("test_id").isNotNull()).select(F.col("id").alias("question_id"), "test_id")
    j = graded.join(q, "question_id")
    agg = j.groupBy("user_id", "test_id").agg(
        F.count_distinct("question_id").alias("answered"),
        F.count_distinct(F.when(F.col("is_correct"), F.col("question_id"))).alias("solved"),
    )
    return agg.select(
        "user_id", "test_id", "answered", "solved",
        F.try_divide(F.col("solved").cast("double"), F.col("answered").cast("double")).alias("score"),
    )


def learner_course_progress(graded: DataFrame, outline: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per learner and course: test steps answered and solved, the furthest one and the last activity.

    ``graded`` is :func:`grade_answers` output with ``answered_at``.  An answer
    counts for every test step, in every course, that asks its question.
    """
    asked = resolved.where((F.col("status") == "ok") & F.col("test_question_id").isNotNull()).select(
        "step_id", F.col("test_question_id").alias("question_id"))
    # Catalogue rows only, so a course's window is small.
    tests = outline.join(asked, "step_id").select(
        "course_id", "question_id", "position", F.count("*").over(Window.partitionBy("course_id")).alias("test_steps"))
    answered = graded.groupBy("user_id", "question_id").agg(
        F.coalesce(F.bool_or("is_correct"), F.lit(False)).alias("solved"), F.max("answered_at").alias("last_answer_at"))
    agg = balanced_join(answered, tests, ["question_id"], ["question_id"]).groupBy("user_id", "course_id", "test_steps").agg(
        F.count("*").alias("answered_steps"),
        F.count_if("solved").alias("solved_steps"),
        F.max("position").alias("furthest_position"),
        F.max("last_answer_at").alias("last_answer_at"),
    )
    return agg.select("user_id", "course_id", "test_steps", "answered_steps", "solved_steps",
                      ratio("solved_steps", "test_steps").alias("progress"), "furthest_position", "last_answer_at")
