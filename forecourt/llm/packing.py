"""Pack documents into training sequences, splitting only those longer than a sequence."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import store, sanitize_text
from forecourt.llm.packing_plan import PlacementRun, plan_packing
from forecourt.llm.tasks import flat_map_rows
from forecourt.llm.word_encoder import ID_BYTES, encoder
from forecourt.operators.ordering import with_row_id
from forecourt.sources.scratch import release


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, sequence_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of up to `sequence_length` tokens.

    `tokenizer` is the path to a Hugging Face tokenizers file. Returns `doc_id`, `piece`
    (zero-based), `start` (token offset in the document), `length`, and `ids` as little-endian
    uint32 values. Rows are not deduplicated. A null or empty text produces only `end_id`.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    return flat_map_rows(
        docs.select("doc_id", sanitize_text().cast("binary").alias("text")),
        "doc_id",
        partial(
            _tokenize_and_split,
            tokenizer=tokenizer,
            size=sequence_length,
            end_id=end_id,
        ),
        "piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, sequence_length: int = 2048) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, aiming for the fewest sequences.

    Requires `doc_id`, `piece` and `length`, with `length` between 1 and `sequence_length`. Other
    columns pass through one shuffle, so drop unneeded ones first. Only the length histogram is
    collected to the driver. Pieces are range-partitioned and numbered by length and id, which
    spreads a skewed length across many tasks. Each row number maps to a slot in the packing plan.
    """
    nested_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("original")
    )
    stored_df = store(nested_df)
    plan = plan_packing(
        _length_histogram(stored_df.select("original.length"), sequence_length)
    )
    sort_keys = ["original.length", "original.doc_id", "original.piece", "tie"]
    indexed_df = with_row_id(
        stored_df.withColumn("tie", F.col("_metadata.row_index")), sort_keys, "slot", 0
    )
    release(stored_df)

    runs = np.array(sorted(plan), np.int64).reshape(-1, len(PlacementRun._fields))
    broadcast_runs = pieces.sparkSession.sparkContext.broadcast(runs.T.copy())

    @F.arrow_udf("sequence_id long, offset long")
    def get_placement(slots: pa.Array) -> pa.Array:
        length, first_sequence, sequences, per_sequence, offset = broadcast_runs.value
        run_starts = np.append(0, np.cumsum(sequences * per_sequence))
        run = np.searchsorted(run_starts, slots.to_numpy(), side="right") - 1
        sequence_idx, piece_idx = np.divmod(
            slots.to_numpy() - run_starts[run], per_sequence[run]
        )
        columns = [
            first_sequence[run] + sequence_idx,
            offset[run] + piece_idx * length[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return indexed_df.withColumn("place", get_placement("slot")).select(
        "original.*", "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _length_histogram(pieces: DataFrame, sequence_length: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, sequence_length), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces are not 1 to {sequence_length} tokens long"
        )
    return histogram


def _tokenize_and_split(
    text: bytes, tokenizer: str, size: int, end_id: int
) -> tuple[np.ndarray, ...]:
    ids = encoder(tokenizer)(text) + end_id.to_bytes(ID_BYTES, "little")
    n_tokens = len(ids) // ID_BYTES
    piece_bytes = size * ID_BYTES
    starts = np.arange(0, n_tokens, size)
    pieces = np.array(
        [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)], object
    )
    return starts // size, starts, np.minimum(n_tokens - starts, size), pieces
