"""Quality rules for documents: fixed limits, then a learned decision list over text statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occuflow.llm.decision_list import learn_decision_list
from occuflow.llm.text_statistics import with_text_statistics
from occuflow.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# What the rules are written in: shares do not depend on a text's length.
MEASURES: dict[str, Column | str] = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def judged_documents(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled_by: str | None = None
) -> DataFrame:
    """Judge every document by its whole text.

    ``labels`` (id, ``quality``: 1 good, 0 bad) covers some of the documents;
    the list is learned from all of them. Where ``id_column`` is a struct of the
    whole document, ``labelled_by`` names its field with the labels' id. Returns the id, the text statistics,
    ``base_failed`` (fewer than 10 words, or more than 20 % of the words inside
    repeated five-word windows), ``rule`` (number of the learned rule that
    rejects the document, else null) and ``kept``. A null text has no words, so
    it fails; repeated ids are judged each by its own text; an empty table
    gives an empty result, and without labels only the fixed limits hold.
    """
    few = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    judged = with_text_statistics(documents, id_column, text_column).withColumn("base_failed", few | repetitive)
    statistics = materialize(judged.withColumns({name: F.expr(how) for name, how in MEASURES.items()}), "text_statistics")
    labelled_by = labelled_by or id_column
    marks = labels.where("quality is not null").select(F.col(labelled_by.split(".")[-1]).alias("labelled_id"), (F.col("quality") == 0).alias("reject"))
    # What fails the fixed limits is settled, so the list learns from the rest.
    learned = learn_decision_list(statistics.where("not base_failed").join(marks, F.col(labelled_by) == F.col("labelled_id")), list(MEASURES))
    return statistics.withColumn("rule", learned.rule_number()).select(
        *[c for c in judged.columns], "rule", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept")
    )
