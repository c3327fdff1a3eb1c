"""Toxicity scoring with a factorization machine over the hashed words and word stems of a text.

Unlike a linear model, it can learn that two words are harmless apart and toxic together, such as
an insult and the name of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size

from logweave.llm import arrays
from logweave.llm.factorization import (
    TERM_BITS,
    FactorizationMachine,
    FactorizationMachineTrainer,
)
from logweave.llm.rows import bounded_sample, null_to_empty
from logweave.llm.tasks import (
    Columns,
    map_text_slices,
    materialize,
    ship_library,
    split_batches_by_size,
)
from logweave.llm.words import TokenizedTexts

# Prefix stems let the model generalize to inflections not seen in training.
STEM_BYTES = 5


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct word and stem hashes per text and offsets, ignoring case and punctuation."""
    words = TokenizedTexts.normalised(texts)
    hashes = np.column_stack([words.hashes(), words.stem_hashes(STEM_BYTES)]).ravel()
    return arrays.unique_per_sequence(hashes >> (64 - TERM_BITS), 2 * words.bounds)


def _featurize_examples(batch: pa.RecordBatch) -> Columns:
    terms, offsets = hash_terms(batch["text"])
    term_lists = arrays.to_lists(terms.view(np.int32), offsets)
    return {
        "draw": arrays.digests(terms, offsets),
        "toxic": batch["toxic"],
        "terms": term_lists,
    }


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    trainer: FactorizationMachineTrainer = FactorizationMachineTrainer(),
    max_examples: int = 50_000,
    max_example_terms: int = 16_000_000,
) -> FactorizationMachine:
    """Train on the documents whose `doc_id` has a `toxic` label (1 or 0) in `labels`.

    Features come from the text only. Training runs on the driver on a hash-based sample: at most
    `max_examples` whole documents, downsampled to about `max_example_terms` terms in total. Null
    labels are ignored, conflicting labels resolve to toxic, and duplicate texts count once. With no
    labels, all scores are below 0.5.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(doc_labels, max_examples)
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    schema = "draw long, toxic boolean, terms array<int>"
    examples = map_text_slices(
        texts.join(broadcast(sampled_labels), "doc_id"), _featurize_examples, schema
    )
    examples = materialize(examples, terms=F.sum(size("terms")))
    sample_fraction = max_example_terms / (examples.metrics["terms"] or 1)
    sample = examples.rows.filter(col("draw") / 2.0**64 + 0.5 <= sample_fraction)
    training_data = _collect_sample(
        sample.dropDuplicates(["draw", "toxic"]).orderBy("draw", "toxic")
    )
    examples.discard()
    return trainer.fit(*training_data)


def _collect_sample(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = sample.toArrow()
    term_chunks = [chunk.to_numpy() for chunk in pc.list_flatten(table["terms"]).chunks]
    offsets = arrays.lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy())
    return (
        np.concatenate([np.empty(0, np.int32), *term_chunks]),
        offsets,
        table["toxic"].to_numpy(),
    )


def score_toxicity(
    documents: DataFrame, model: FactorizationMachine, name: str = "toxicity"
) -> DataFrame:
    """Add or replace column `name` with the probability that each row's full text is toxic.

    Null and empty texts score the same as a text with no known words, and duplicate rows get equal
    scores. No shuffle is needed; `FactorizationMachineTrainer.max_terms` caps the broadcast size.
    """
    ship_library(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = split_batches_by_size([pa.record_batch({"text": texts})])
            scores = [
                broadcast_model.value.chances(*hash_terms(batch["text"]))
                for batch in slices
            ]
            yield pa.array(np.concatenate([np.empty(0), *scores]))

    return documents.withColumn(name, predict_toxicity(null_to_empty("text")))
