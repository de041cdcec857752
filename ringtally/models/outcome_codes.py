"""Suggest an outcome code from an agent's note.

The classifier is naive Bayes, stored as a table with one row per observed (word, code) pair.
Training is an aggregation and inference is a join, so there is no limit on the number of codes or
the vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    ln,
    log1p,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from ringtally.functions.aggregates import most_frequent, sum_where
from ringtally.functions.text import fold_case, words
from ringtally.functions.tickets import outcome_code
from ringtally.models.evaluation import Evaluation, evaluate
from ringtally.operators.calls import finished_calls
from ringtally.operators.joins import join_null_safe
from ringtally.schemas import BIGINT, DOUBLE, TEXT, struct
from ringtally.session import cached
from ringtally.sources.files import Folder

NOTE_COLUMN = "typification_desc"
SUGGESTION = struct(
    typification_desc=TEXT, calls=BIGINT, uncoded_calls=BIGINT, suggested_code=TEXT
)

_KNOWN_NOTES = struct(typification_desc=TEXT, usual_code=TEXT)
# Weights are in log space: `prior` is the code's note count, `unseen` is the smoothed probability
# of a word never seen with the code, and `lift` is this word's probability relative to `unseen`.
_WORD_WEIGHTS = struct(word=TEXT, guess=TEXT, prior=DOUBLE, unseen=DOUBLE, lift=DOUBLE)
_SMOOTHING = 0.1
_VALIDATION_FOLDS = 5


@dataclass(frozen=True)
class OutcomeCodeModel:
    """Map notes seen in training to their most frequent code, and classify new ones by their words.

    Notes with no known words fall back to the majority class, ``commonest``. ``word_weights`` is
    empty if the classifier did not beat that baseline on the validation split.
    """

    commonest: str
    known_notes: DataFrame
    word_weights: DataFrame

    @classmethod
    def train(cls, tickets: DataFrame, path: str) -> "OutcomeCodeModel | None":
        """Train on coded calls and save to the new folder ``path``; return None if no calls."""
        folder = Folder(tickets.sparkSession, path)
        with cached(_count_notes(tickets).filter("code IS NOT NULL")) as notes:
            code_counts = notes.groupBy("code").agg(F.sum("calls").alias("calls"))
            majority_code = code_counts.agg(most_frequent("code", "calls")).first()[0]
            if majority_code is None:
                return None
            known_notes = notes.groupBy(NOTE_COLUMN).agg(
                most_frequent("code", "calls").alias("usual_code")
            )
            known_notes.write.parquet(folder / "known_notes")
            training_notes = notes.filter(
                lit(_model_beats_baseline(notes, majority_code))
            )
            _fit(training_notes).write.parquet(folder / "word_weights")
        folder.create_json("model.json", {"commonest": majority_code})
        return cls.load(tickets.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutcomeCodeModel":
        """Load a model saved by :meth:`train`."""
        folder = Folder(spark, path)
        return cls(
            folder.read_json("model.json")["commonest"],
            spark.read.schema(_KNOWN_NOTES).parquet(folder / "known_notes"),
            spark.read.schema(_WORD_WEIGHTS).parquet(folder / "word_weights"),
        )

    def score(self, tickets: DataFrame) -> DataFrame:
        """Return each distinct note with its total and uncoded call counts and a suggested code."""
        uncoded_calls = sum_where("calls", col("code").isNull())
        notes = (
            _count_notes(tickets)
            .groupBy(NOTE_COLUMN)
            .agg(F.sum("calls").alias("calls"), uncoded_calls.alias("uncoded_calls"))
        )
        return self._suggest(notes).select(*SUGGESTION.names)

    def evaluate(self, tickets: DataFrame) -> Evaluation:
        """Compare the model's accuracy on coded calls with an exact-match lookup baseline."""
        scored = self._suggest(_count_notes(tickets).filter("code IS NOT NULL"))
        baseline = coalesce("usual_code", lit(self.commonest))
        is_correct = (
            col("code") == prediction
            for prediction in (col("suggested_code"), baseline)
        )
        return evaluate(scored, "outcome code accuracy", *is_correct, weight="calls")

    def _suggest(self, notes: DataFrame) -> DataFrame:
        predicted = _with_predicted_code(notes, self.word_weights, self.commonest)
        suggested_code = coalesce("usual_code", "guess")
        return predicted.join(self.known_notes, NOTE_COLUMN, "left").withColumn(
            "suggested_code", suggested_code
        )


def _count_notes(tickets: DataFrame) -> DataFrame:
    calls_with_notes = finished_calls(tickets).filter(col(NOTE_COLUMN).isNotNull())
    return calls_with_notes.groupBy(NOTE_COLUMN, outcome_code().alias("code")).agg(
        count("*").alias("calls")
    )


def _fit(notes: DataFrame) -> DataFrame:
    """Fit word weights, counting each note once per code.

    Notes are not weighted by call count because new notes resemble rare ones, not boilerplate.
    """
    tokenized = notes.select(
        col("code").alias("guess"), words(fold_case(NOTE_COLUMN)).alias("words")
    )
    word_counts = (
        tokenized.withColumn("word", explode("words")).groupBy("guess", "word").count()
    )
    vocab_size = max(word_counts.select("word").distinct().count(), 1)
    code_stats = tokenized.groupBy("guess").agg(
        ln(count("*")).alias("prior"),
        ln(_SMOOTHING / (F.sum(size("words")) + _SMOOTHING * vocab_size)).alias(
            "unseen"
        ),
    )
    weights = join_null_safe(word_counts, code_stats, ["guess"])
    return weights.withColumn("lift", log1p(col("count") / _SMOOTHING))[
        _WORD_WEIGHTS.names
    ]


def _with_predicted_code(
    notes: DataFrame, word_weights: DataFrame, majority_code: str
) -> DataFrame:
    """Add ``guess``: the most likely code among those that share a word with the note."""
    # Key notes by hash so that long text is not duplicated for every exploded word.
    hashed = notes.withColumn("digest", unhex(sha2(NOTE_COLUMN, 256)))
    distinct_notes = hashed.select("digest", NOTE_COLUMN).distinct()
    tokens = distinct_notes.select(
        "digest", explode(words(fold_case(NOTE_COLUMN))).alias("word")
    )
    known_word_counts = (
        tokens.join(word_weights, "word", "left_semi").groupBy("digest").count()
    )
    matches = tokens.join(word_weights, "word").groupBy(
        "digest", "guess", "prior", "unseen"
    )
    scored = matches.agg(F.sum("lift").alias("lift")).join(known_word_counts, "digest")
    # Round so that ties do not depend on floating-point summation order.
    scored = scored.selectExpr("*", "round(prior + count * unseen + lift, 6) AS score")
    predictions = scored.groupBy("digest").agg(
        most_frequent("guess", "score").alias("guess")
    )
    return (
        hashed.join(predictions, "digest", "left")
        .drop("digest")
        .fillna({"guess": majority_code})
    )


def _model_beats_baseline(notes: DataFrame, majority_code: str) -> bool:
    is_holdout = pmod(xxhash64(NOTE_COLUMN), lit(_VALIDATION_FOLDS)) == 0
    predicted = _with_predicted_code(
        notes.filter(is_holdout), _fit(notes.filter(~is_holdout)), majority_code
    )
    is_correct = expr("code = guess"), col("code") == majority_code
    evaluation = evaluate(predicted, "accuracy on held-out notes", *is_correct)
    return bool(evaluation.cases) and evaluation.model > evaluation.baseline
