"""Fill-in-the-middle (FIM) transformation: split a text into three segments and move the middle to the end.

Based on Bavarian et al., "Efficient training of language models to fill in the middle", 2022. The candidate
split points of a batch of texts are stored in one ``BoundarySet``. Two rank queries count a text's units, and
two select queries locate its split points. Python returns only those numbers, and Spark rearranges the text.
No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from landbase.functions.columns import to_column_map, named, quoted
from landbase.llm.arrays import split_batches_by_bytes
from landbase.llm.boundary_set import CHUNK_SIZE, BoundarySet
from landbase.llm.frames import SANITIZED_TEXT, unpack_row, pack_row
from landbase.llm.markers import validate_markers
from landbase.llm.utf8 import to_utf8_buffer
from landbase.llm.words import is_not_space

# Test whether a unit starts at a byte, given the previous byte. A word includes its trailing whitespace.
_UNIT_START_PREDICATES = {
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
    "word": lambda prev_byte, byte: is_not_space(byte) & ~is_not_space(prev_byte),
    "character": lambda prev_byte, byte: byte & 0xC0 != 0x80,
}
_SEGMENT_ORDERS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_BYTES_PER_SET = 1 << 22


@dataclass(frozen=True)
class InfillingConfig:
    """Fill-in-the-middle settings. Texts are split at ``unit`` boundaries: 'line', 'word' or 'character'.

    ``rate_percent`` of the texts are transformed, and ``spm_percent`` of those use suffix-prefix-middle order.
    """

    unit: str = "line"
    rate_percent: int = 50
    spm_percent: int = 50
    seed: int = 0
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_START_PREDICATES:
            raise ValueError(
                f"The unit is one of {', '.join(_UNIT_START_PREDICATES)}, not {self.unit!r}"
            )
        if not (0 <= self.rate_percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("Percentages lie between 0 and 100")
        validate_markers(list(self.markers.values()))

    @property
    def markers(self) -> dict[str, str]:
        """Mapping from each segment name to the marker that precedes it."""
        return {
            "prefix": self.prefix_marker,
            "suffix": self.suffix_marker,
            "middle": self.middle_marker,
        }


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transformation, adding ``output``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``form`` is 'psm' or 'spm' depending on the segment order. It is 'plain', with unchanged text and null
    lengths, if the text is not sampled, already contains a marker, or is empty or null. Both split points
    are sampled uniformly from the unit boundaries, including both ends; if they are equal, the middle is empty.

    Sampling is deterministic given the seed and ``doc_id`` (or the text if the id is null), so reruns and
    duplicate rows produce the same result. Very long texts need no special handling, and their boundaries use
    at most one bit per byte. Empty input produces empty output. Existing columns with the same name as a
    result column are replaced.
    """

    @arrow_udf("n_units bigint, first_cut int, second_cut int")
    def find_split_points(
        texts: pa.Array, first_rand: pa.Array, second_rand: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "first": first_rand, "second": second_rand}
        )
        return pa.concat_arrays(
            [
                _choose_split_points(sub_batch, config.unit)
                for sub_batch in split_batches_by_bytes([batch], _BYTES_PER_SET)
            ]
        )

    digest = (
        f"sha2('{config.seed}:' || coalesce(string(doc_id), {SANITIZED_TEXT}), 256)"
    )
    rand_exprs = [
        f"bigint(conv(substring(digest, {8 * i + 1}, 8), 16, 10))" for i in range(4)
    ]
    has_marker = " OR ".join(
        f"contains(text, {quoted(marker)})" for marker in config.markers.values()
    )
    form = f"""CASE WHEN text = '' OR {has_marker} OR {rand_exprs[2]} % 100 >= {config.rate_percent} THEN 'plain'
                    WHEN {rand_exprs[3]} % 100 < {config.spm_percent} THEN 'spm' ELSE 'psm' END"""
    hashed_df = docs.select(pack_row(), *named(text=SANITIZED_TEXT, digest=digest))
    split_df = hashed_df.withColumns(
        to_column_map(
            form=form, cuts=find_split_points("text", *map(expr, rand_exprs[:2]))
        )
    )
    segment_cols = to_column_map(
        prefix="string(substring(binary(text), 1, cuts.first_cut))",
        middle="string(substring(binary(text), cuts.first_cut + 1, cuts.second_cut - cuts.first_cut))",
        suffix="string(substring(binary(text), cuts.second_cut + 1))",
    )
    output_cases = (
        f"WHEN '{name}' THEN concat({', '.join(f'{quoted(config.markers[segment])}, {segment}' for segment in order)})"
        for name, order in _SEGMENT_ORDERS.items()
    )
    return unpack_row(
        split_df.withColumns(segment_cols),
        n_units="cuts.n_units",
        form="form",
        prefix_chars="if(form = 'plain', NULL, bigint(length(prefix)))",
        middle_chars="if(form = 'plain', NULL, bigint(length(middle)))",
        output=f"CASE form {' '.join(output_cases)} ELSE text END",
    )


def restore_text(config: InfillingConfig = InfillingConfig()) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns."""

    def build_restore_expr(order: tuple[str, ...]) -> str:
        markers = [quoted(config.markers[segment]) for segment in order]
        tails = [f"substring_index(output, {marker}, -1)" for marker in markers]
        segments = [
            f"substring_index({tail}, {next_marker}, 1)"
            for tail, next_marker in zip(tails, markers[1:])
        ]
        return "concat({prefix}, {middle}, {suffix})".format(
            **dict(zip(order, [*segments, tails[-1]], strict=True))
        )

    cases = " ".join(
        f"WHEN '{name}' THEN {build_restore_expr(order)}"
        for name, order in _SEGMENT_ORDERS.items()
    )
    return expr(f"CASE form {cases} ELSE output END")


def _choose_split_points(batch: pa.RecordBatch, unit: str) -> pa.StructArray:
    """Return each text's unit count and its two split points as byte offsets."""
    data, text_offsets = to_utf8_buffer(batch["text"])
    boundaries = BoundarySet(_boundary_flags(data, text_offsets, unit))
    ranks = boundaries.rank(text_offsets)
    n_units = np.diff(ranks)
    split_indices = np.sort(
        [
            batch[col_name].to_numpy() % (n_units + 1)
            for col_name in ("first", "second")
        ],
        axis=0,
    )
    split_offsets = (
        boundaries.select((ranks[:-1] + split_indices).ravel()).reshape(2, -1)
        - text_offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [n_units, *split_offsets.astype(np.int32)],
        ["n_units", "first_cut", "second_cut"],
    )


def _boundary_flags(
    data: np.ndarray, text_offsets: np.ndarray, unit: str
) -> Iterator[np.ndarray]:
    """Yield a boolean mask per chunk that marks where units start. Both ends of every text are also marked."""
    for chunk_start in range(0, len(data) + 1, CHUNK_SIZE):
        flags = np.zeros(CHUNK_SIZE, bool)
        start = max(chunk_start, 1)
        end = min(chunk_start + CHUNK_SIZE, len(data))
        flags[start - chunk_start : end - chunk_start] = _UNIT_START_PREDICATES[unit](
            data[start - 1 : end - 1], data[start:end]
        )
        offsets_in_chunk = text_offsets[
            slice(
                *np.searchsorted(text_offsets, [chunk_start, chunk_start + CHUNK_SIZE])
            )
        ]
        flags[offsets_in_chunk - chunk_start] = True
        yield flags
