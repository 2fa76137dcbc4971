"""The columns that jobs over whole tables return, on small made-up tables."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from deckflow.llm import jobs
from deckflow.sources.tables import table_path


def test_packed_documents_carry_a_checksum_of_their_tokens(spark, scratch):
    texts = ["Some words here.", None, "", "long " * 5000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(table_path(scratch, "documents"))
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {}
    for i, text in enumerate(texts):
        ids = coder.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[start : start + 2048], "<u4")
            want[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    got = jobs.packed_documents(spark, scratch)
    assert got.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    rows = got.collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len({r.sequence_id for r in rows}) == 3


def test_collocations_of_a_small_table_are_counted(spark, scratch):
    rows = [(i, "New York is far. New York", None) for i in range(30)] + [(99, None, "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(table_path(scratch, "documents"))
    got = jobs.phrase_collocations(spark, scratch)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [("und", 1, "new york", 60, 60, 60, 180, 1_000_000), ("und", 2, "new york is far", 30, 60, 30, 180, 666_666)]
