"""PII detection in free text: patterns for identifiers, and a model for names and addresses.

The model is a logistic regression that classifies each token from hashed features of the token
and its context (``text_tokens``). It is trained only on spans annotated by data stewards, so its
predictions for a text never depend on which other texts are scored. The annotated notes also
contain capitalized words and plain numbers that are not entities, which serve as negative
examples. Adjacent tokens with the same label are merged into a span. Inference covers every text
in full and runs entirely in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    element_at,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lakescout.functions import entities
from lakescout.functions.arrays import make_struct
from lakescout.models.text_tokens import (
    known_language_terms,
    foreign_language_terms,
    explode_tokens,
    word_hashes,
)
from lakescout.models.training import to_weighted_examples
from lakescout.operators.pii import detect_pii_entities
from lakescout.scale.workspace import materialize_and_measure
from lakescout.sources.hadoop import write_json_atomic, read_json

# A token's label is the 1-based index of its category in this list, or 0 outside any span.
MODEL_CATEGORIES = ["Person", "Address"]

# Approximate limit on the total characters of labeled notes used for training.
MAX_TRAINING_CHARS = 500_000

_SPAN_COLUMNS = ["text_id", "start_offset", "length", "category"]

_MIN_NOTES_PER_WORD = 8
_MAX_VOCABULARY_SIZE = 20_000
_NUM_FEATURES = 1 << 16
_REGULARIZATION = 1.0
_MAX_ITERATIONS = 40

# Cost of a false negative relative to a false positive: a missed token exposes part of a name.
_FALSE_NEGATIVE_COST = 2.0

# For partition sizing, a token row with its terms counts as this many narrow rows.
_ROW_WIDTH = 2


@dataclass(frozen=True)
class TextModel:
    """A token classifier: a vocabulary of word hashes and the fitted logistic regression."""

    vocabulary: list[int]
    regression: LogisticRegressionModel

    def save(self, model_dir: str) -> None:
        """Save the model to a directory that does not already contain one."""
        self.regression.save(f"{model_dir}/model")
        payload = {"words": self.vocabulary}
        write_json_atomic(
            SparkSession.active(), f"{model_dir}/vocabulary.json", payload
        )

    @classmethod
    def load(cls, model_dir: str) -> TextModel:
        """Load a model written by ``save``."""
        vocabulary = read_json(SparkSession.active(), f"{model_dir}/vocabulary.json")[
            "words"
        ]
        return cls(vocabulary, LogisticRegressionModel.load(f"{model_dir}/model"))


def _with_features(df: DataFrame) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(df)


def _sample_labeled_notes(notes: DataFrame, max_chars: int) -> DataFrame:
    """Return the labeled notes, downsampled by hash to about ``max_chars`` if they exceed it."""
    labeled = notes.filter(col("spans").isNotNull()).select("text_id", "body", "spans")
    total_chars = labeled.agg(F.sum(length("body"))).first()[0] or 1
    return labeled.filter(pmod(xxhash64("text_id"), lit(total_chars)) < max_chars)


def _build_vocabulary(notes: DataFrame) -> list[int]:
    words = notes.select(explode(array_distinct(word_hashes("body"))).alias("word"))
    frequent = words.groupBy("word").count().filter(col("count") >= _MIN_NOTES_PER_WORD)
    return [
        row.word
        for row in frequent.orderBy(desc("count"), "word").take(_MAX_VOCABULARY_SIZE)
    ]


def train_text_model(
    notes: DataFrame, model_dir: str, max_chars: int = MAX_TRAINING_CHARS
) -> TextModel | None:
    """Train on the notes with non-null ``spans``, save the model, and return it reloaded.

    In mixed-case notes, each token yields two examples with the same label: one with all features,
    and one with shape features only, to simulate a language outside the model's vocabulary.
    Returns ``None`` if the tokens have fewer than two distinct labels.
    """

    def filter_spans(category: str) -> Column:
        return F.filter("spans", lambda span: span["category"] == category)

    sample = _sample_labeled_notes(notes, max_chars)
    label = col("marked")
    vocabulary = _build_vocabulary(sample)
    tokens = explode_tokens(sample, vocabulary, *map(filter_spans, MODEL_CATEGORIES))
    feature_sets = array(known_language_terms(), foreign_language_terms())
    selected_sets = F.slice(feature_sets, 1, when(col("has_case"), 2).otherwise(1))
    examples, (num_examples, has_multiple_labels) = materialize_and_measure(
        tokens.select(explode(selected_sets).alias("terms"), label),
        count("*"),
        F.min(label) < F.max(label),
    )
    if not has_multiple_labels:
        return None
    regression = LogisticRegression(
        labelCol="marked",
        weightCol="weight",
        family="multinomial",
        regParam=_REGULARIZATION / num_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        thresholds=[_FALSE_NEGATIVE_COST, *(1.0 for _ in MODEL_CATEGORIES)],
    )
    fitted = regression.fit(
        _with_features(to_weighted_examples(examples, _ROW_WIDTH * num_examples))
    )
    TextModel(vocabulary, fitted).save(model_dir)
    return TextModel.load(model_dir)


def _predict_spans(texts: DataFrame, model: TextModel) -> DataFrame:
    """Return spans of consecutive tokens with the same predicted category, skipping identifiers."""
    identifiers = transform(
        entities.entities(col("body")),
        lambda entity: entity.withField("length", length(entity["entity_text"])),
    )
    candidates = explode_tokens(texts, model.vocabulary, identifiers).filter(
        col("marked") == 0
    )
    terms = when(col("is_foreign"), foreign_language_terms()).otherwise(
        known_language_terms()
    )
    featurized = _with_features(candidates.withColumn("terms", terms))
    label = col("prediction").cast("int")
    predictions = model.regression.transform(featurized).select(
        "text_id",
        "position",
        "own",
        inline(
            array(
                make_struct(
                    label=label, chance=array_max(vector_to_array("probability"))
                )
            )
        ),
    )
    # Gaps and islands: position minus rank is constant across adjacent tokens with the same label.
    rank = row_number().over(Window.partitionBy("text_id", "label").orderBy("position"))
    runs = (
        predictions.filter(col("label") > 0)
        .withColumn("run", col("position") - rank)
        .groupBy("text_id", "label", "run")
        .agg(
            sort_array(collect_list(struct("position", "own")))["own"].alias("tokens"),
            avg("chance").alias("confidence_score"),
        )
    )
    first_token = col("tokens")[0]
    raw_text = concat_ws("", transform("tokens", lambda t: concat(t.gap, t.token)))
    # A span must start and end with a word, so strip leading and trailing punctuation.
    prefix = regexp_extract(raw_text, r"\A[^\p{L}\p{N}]*", 0)
    entity_text = regexp_extract(
        raw_text, r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{M}\p{N}])?", 0
    )
    return runs.select(
        "text_id",
        (first_token.start - length(first_token.gap) + length(prefix)).alias(
            "start_offset"
        ),
        length(entity_text).alias("length"),
        element_at(lit(MODEL_CATEGORIES), col("label")).alias("category"),
        entity_text.alias("entity_text"),
        "confidence_score",
    ).filter(col("length") > 0)


def recognize_entities(texts: DataFrame, model: TextModel | None) -> DataFrame:
    """Return one row per entity in each full ``body``, with its span, category and confidence.

    ``subcategory`` distinguishes full names from single names, and PO boxes from street addresses.
    Without a model, only pattern-based identifiers are detected.
    """
    detected = detect_pii_entities(texts)
    if model is not None:
        detected = detected.unionByName(_predict_spans(texts, model))
    category = col("category")
    text = col("entity_text")
    name_type = when(text.rlike(r"\s"), "FullName").otherwise("SingleName")
    address_type = when(text.rlike(r"(?i)\bbox\b"), "PostBox").otherwise(
        "StreetAddress"
    )
    subcategory = when(category == "Person", name_type).when(
        category == "Address", address_type
    )
    return detected.select(
        "text_id",
        "start_offset",
        "length",
        category,
        subcategory.alias("subcategory"),
        text,
        "confidence_score",
    )


def evaluate_spans(notes: DataFrame, model: TextModel) -> DataFrame:
    """Compute exact-match span precision and recall per category on the labeled notes."""
    labeled = notes.filter(col("spans").isNotNull())
    true_spans = (
        labeled.select("text_id", inline("spans")).select(_SPAN_COLUMNS).distinct()
    )
    joined = true_spans.withColumn("is_marked", lit(True)).join(
        _predict_spans(labeled, model).withColumn("is_found", lit(True)),
        _SPAN_COLUMNS,
        "full",
    )
    is_labeled = col("is_marked")
    is_predicted = col("is_found")
    true_positives = count_if(is_labeled & is_predicted)
    return joined.groupBy("category").agg(
        count(is_labeled).alias("marked_spans"),
        try_divide(true_positives, count(is_predicted)).alias("precision"),
        try_divide(true_positives, count(is_labeled)).alias("recall"),
    )
