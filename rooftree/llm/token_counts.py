"""Count tokens per document without encoding whole documents.

Tokens never cross a pre-token boundary, and a corpus has far fewer distinct pre-tokens than words. Each
distinct pre-token is therefore tokenized once, and a document's count is the sum of those token counts,
weighted by each pre-token's frequency in the document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from rooftree.errors import ConfigError
from rooftree.llm.lexicon import count_distinct_tokens, sum_over_tokens
from rooftree.llm.pretokens import Pretokenizer
from rooftree.llm.ragged import RaggedArray
from rooftree.sources.scratch import materialize


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full ``text``.

    ``tokenizer_file`` is a byte-level BPE in the ``tokenizers`` JSON format. No special tokens are added, and
    one that appears in a text counts as a single token. Null or empty text counts as 0. Rows with null or
    duplicate ids, and duplicate rows, each get their own result. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pretokenizer = _build_pretokenizer(json.loads(tokenizer_json))
    lexicon = count_distinct_tokens(docs, pretokenizer).withColumn(
        "n_tokens", _count_bpe_tokens(tokenizer_json, col("token"))
    )
    totals = sum_over_tokens(
        docs,
        pretokenizer,
        materialize(lexicon, "pretokens").rows,
        {"n_bytes": _count_bytes},
    )
    return totals.select(
        "doc_id", col("n_bytes").cast("bigint"), col("n_tokens").cast("bigint")
    )


def _build_pretokenizer(config: dict) -> Pretokenizer:
    """Build a ``Pretokenizer``, rejecting tokenizers that split differently because their counts would be wrong."""
    splitter = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    uses_standard_split = splitter.get("type") == "ByteLevel" and splitter.get(
        "use_regex", True
    )
    modifies_text = config.get("normalizer") or splitter.get("add_prefix_space")
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    if not uses_standard_split or modifies_text or is_context_sensitive:
        raise ConfigError(
            "token counts need a byte-level BPE with the standard split and no normalizer"
        )
    return Pretokenizer([token["content"] for token in added_tokens])


def _count_bpe_tokens(tokenizer_json: str, pretoken: Column) -> Column:
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the cache: pre-tokens are distinct, and a worker would retain the cache of every task it has run.
        tokenizer.model._resize_cache(0)
        for pretokens in batches:
            encodings = (
                tokenizer.encode(text, add_special_tokens=False)
                for text in pretokens.to_pylist()
            )
            yield pa.array(map(len, encodings), pa.int32())

    return arrow_udf(count_batch_tokens, "int")(pretoken.cast("string"))


def _count_bytes(pretokens: RaggedArray) -> np.ndarray:
    lengths = pc.binary_length(pretokens.values.dictionary)
    return pretokens.sums(lengths.take(pretokens.values.indices).to_numpy())
