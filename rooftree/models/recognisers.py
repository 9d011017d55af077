"""Text recognisers: template matching on supplied or learned glyphs, and an external OCR engine."""

from __future__ import annotations

import shutil
import subprocess
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    getbit,
    inline,
    isnotnull,
    lit,
    sequence,
    shiftleft,
    struct,
    transform,
    udf,
)

from rooftree.errors import UnreadableObject
from rooftree.functions.bitmaps import decode_bitmap, extract_text_cells
from rooftree.operators.extraction import extract_cell_lines
from rooftree.operators.joins import join_many_to_one
from rooftree.operators.ordering import top_n_per_group
from rooftree.operators.readings import split_characters, deduplicate_transcripts
from rooftree.sources.scratch import materialize

# The recogniser is serialized with every task, so its size is capped.
MAX_GLYPHS = 16_384

# Maximum number of glyphs learned per symbol, enough to cover several typefaces.
GLYPHS_PER_SYMBOL = 16

# Bounds memory usage when processing a large scan.
_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True, eq=False)
class GlyphRecogniser:
    """Matches each bitmap cell to the nearest glyph by Hamming distance. Ties go to the first glyph."""

    bitmaps: np.ndarray
    symbols: np.ndarray

    @classmethod
    def from_table(cls, glyphs: DataFrame) -> GlyphRecogniser:
        """Load ``symbol`` and ``bitmap`` ordered by ``glyph_id``. If the table is empty, all cells read as blank."""
        rows = (
            glyphs.orderBy("glyph_id").select("bitmap", "symbol").take(MAX_GLYPHS + 1)
        )
        if len(rows) > MAX_GLYPHS:
            raise ValueError(f"a recogniser holds at most {MAX_GLYPHS} glyphs")
        bitmaps, symbols = zip(*rows or [(0, " ")])
        return cls(
            np.array(bitmaps, np.int64).view(np.uint64), np.array(symbols, object)
        )

    def __call__(self, content: bytes) -> str:
        cells = extract_text_cells(decode_bitmap(content))
        flat_cells = cells.reshape(-1, 1)
        nearest = np.empty(cells.size, np.intp)
        batch_size = _COMPARISONS_PER_BATCH // len(self.bitmaps)
        for start in range(0, cells.size, batch_size):
            distances = np.bitwise_count(
                flat_cells[start : start + batch_size] ^ self.bitmaps
            )
            nearest[start : start + batch_size] = distances.argmin(axis=1)
        lines = self.symbols[nearest].reshape(cells.shape).tolist()
        return "\n".join("".join(line).rstrip(" ") for line in lines)


@dataclass(frozen=True)
class CommandRecogniser:
    """Runs an OCR engine installed on the executors, passing an image on stdin and reading UTF-8 from stdout.

    Defaults to Tesseract, which supports the common image formats in any layout.
    """

    command: Sequence[str] = ("tesseract", "stdin", "stdout")
    timeout_seconds: float = 300

    def is_installed(self, spark: SparkSession) -> bool:
        """Check on one executor whether the engine's executable is available."""
        which_udf = udf(lambda executable: shutil.which(executable), "string")
        return (
            spark.range(1, numPartitions=1)
            .select(which_udf(lit(self.command[0])))
            .first()[0]
            is not None
        )

    def __call__(self, content: bytes) -> str:
        result = subprocess.run(
            self.command,
            input=content,
            capture_output=True,
            timeout=self.timeout_seconds,
            check=False,
        )
        if result.returncode > 0:
            raise UnreadableObject(result.stderr.decode(errors="replace").strip())
        result.check_returncode()
        return result.stdout.decode()


def learn_glyphs(
    scans: DataFrame, transcripts: DataFrame, glyphs_per_symbol: int = GLYPHS_PER_SYMBOL
) -> DataFrame:
    """Learn a glyph table from every cell of the scans that have transcripts.

    Each distinct cell bitmap is labelled by majority vote of its transcribed characters, which
    suppresses typos. Each symbol's bitmaps are then clustered around its most frequent ones, and
    each cluster's glyph is built by a per-pixel majority vote of its cells.
    """
    votes = (
        _labelled_cells(scans, transcripts)
        .groupBy("bitmap", "symbol")
        .agg(F.sum("vote").alias("n_votes"))
    )
    top_labels = top_n_per_group(
        votes, ["bitmap"], [desc("n_votes"), "symbol"], 1, "place"
    ).drop("place")
    labelled = materialize(top_labels, "shapes").rows
    top_bitmaps = top_n_per_group(
        labelled, ["symbol"], [desc("n_votes"), "bitmap"], glyphs_per_symbol, "place"
    )
    centres = top_bitmaps.groupBy("symbol").agg(
        collect_list(struct("place", "bitmap")).alias("centres")
    )

    def distance_and_rank(centre: Column) -> Column:
        return struct(
            bit_count(centre["bitmap"].bitwiseXOR(col("bitmap"))),
            centre["place"].alias("place"),
        )

    nearest = array_min(transform("centres", distance_and_rank))["place"]
    clustered = join_many_to_one(labelled, centres, ["symbol"]).withColumn(
        "place", nearest
    )
    pixels = clustered.withColumn("pixel", explode(sequence(lit(0), lit(63))))
    pixel_votes = pixels.groupBy("symbol", "place", "pixel").agg(
        F.sum("n_votes").alias("n_votes"),
        F.sum(col("n_votes") * getbit("bitmap", "pixel")).alias("n_inked"),
    )
    bitmap = bit_or(expr("shiftleft(cast(2 * n_inked > n_votes as bigint), pixel)"))
    glyphs = pixel_votes.groupBy("symbol", "place").agg(
        bitmap.alias("bitmap"), F.max("n_votes").alias("n_votes")
    )
    # Ties go to the lowest id, so order every symbol's top-ranked glyph before any second-ranked one.
    glyph_id = shiftleft(col("place").cast("bigint"), 32) + F.ascii("symbol")
    return glyphs.select(glyph_id.alias("glyph_id"), "symbol", "bitmap", "n_votes")


def _labelled_cells(scans: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Pair each cell's ``bitmap`` with its transcribed ``symbol``; cells beyond the transcript are spaces.

    The ``vote`` weights of a scan's transcripts sum to 1, so frequently transcribed scans do not dominate.
    """
    counts = (
        transcripts.where(isnotnull("transcript"))
        .groupBy("path")
        .agg(count("*").alias("n_transcripts"))
    )
    transcribed = join_many_to_one(scans.select("path", "content"), counts, ["path"])
    # Decimal sums are order-independent, so ties between bitmaps are deterministic.
    vote = (col("n_copies") / col("n_transcripts")).cast("decimal(8,7)").alias("vote")
    examples = join_many_to_one(
        deduplicate_transcripts(transcripts), transcribed, ["path"]
    ).select("typed", vote, "content")

    lines = extract_cell_lines(examples.hint("rebalance")).select(
        "vote",
        col("cells").alias("bitmap"),
        split_characters(get("typed", "line_no")).alias("symbol"),
    )
    cells = lines.select("vote", inline(arrays_zip("bitmap", "symbol")))
    return cells.where(isnotnull("bitmap")).fillna(" ", ["symbol"])
