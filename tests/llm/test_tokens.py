"""Token ids, packing, id files and token counts against the tokenizer libraries."""

import gc
import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from railmart.llm import id_files, packing, token_counts
from railmart.llm.huffman import code_lengths
from railmart.llm.tokens import TextEncoder, encoder, tokenizer_source

# Made up for the test, with deliberately odd characters.
TEXTS = ["Plain words, plain ends.", None, "", "  two  blanks ", "don't WE'RE x.y,z .. a.,", "<|endoftext|> İstanbul ΣΑΣ ﬀ",
         "日本語 テキスト。\n\nnext\tline\x00", "word " * 5000, "word " * 5000, "é é ß ŉ 12,345.67"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(9 - k, t, k) for k, t in enumerate(TEXTS)], "doc_id long, text string, length int")


def ids_of(library, text, end):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_encoder_equals_library(library):
    assert encoder(tokenizer_source()).encode(TEXTS) == [ids_of(library, t, 0)[:-1].tobytes() for t in TEXTS]


def test_packing(library, docs):
    rows = packing.pack(docs).collect()
    expected = set()
    for k, text in enumerate(TEXTS):
        ids = ids_of(library, text, packing.END_ID)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start:start + 2048]
            expected.add((9 - k, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [offset for offset, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_packing_frees_its_encoder_after_the_task(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    rows = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["onlypackedhere"]})
    assert sum(x.num_rows for x in packing._cut(tokenizer_source(), 2048)(iter([rows]))) == 1
    gc.collect()
    assert not [x for x in gc.get_objects() if isinstance(x, TextEncoder) and "onlypackedhere" in x.known]


def test_plan_is_optimal_where_pairs_fill(spark):
    plan = packing.Plan({6: 3, 4: 3, 7: 1, 3: 1, 5: 4}, 10)
    assert plan.sequences == 6


def test_id_files(spark, library, docs):
    start, expected = 0, []
    for k in range(10):
        ids = ids_of(library, TEXTS[9 - k], id_files.END_ID)
        expected.append((k, start, len(ids), zlib.crc32(ids.tobytes()), ids.tobytes()))
        start += len(ids)
    folder = id_files.run_folder(spark, "test-ids")
    id_files.write_ids(docs, folder)
    found = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32, bytes(r.ids)) for r in id_files.read_ids(spark, folder).collect())
    assert found == expected


def test_id_files_of_an_empty_table(spark, docs):
    folder = id_files.run_folder(spark, "test-ids")
    id_files.write_ids(docs.limit(0), folder)
    assert id_files.read_ids(spark, folder).count() == 0


def test_code_lengths_are_limited():
    counts = np.array([2**k for k in range(40)])
    lengths = code_lengths(counts, 8).astype(int)
    assert lengths.max() == 8 and (2.0 ** -lengths).sum() == 1 and (np.diff(lengths) <= 0).all()


def test_unigram_counts(docs):
    vocabulary = token_counts.unigram_vocabulary()
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs).collect()}
    assert found == {9 - k: len(library.encode(t or "", add_special_tokens=False).ids) for k, t in enumerate(TEXTS)}


def test_ids_of_any_text_equal_the_tokenizer():
    rng = random.Random(6)
    parts = ["word", "Word's", "ÉTÉ", "ß", "Σ", "İ", "12", "²", "’", "'", "'ll", "...", "!?", "###", "=", "̸", "é", "日本", "<|endoftext|>", "_", "-",
             " ", " ", "  ", "\n", "\t", "\x00", "\xa0", ",", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    whole = Tokenizer.from_str(tokenizer_source())
    expected = [np.array(x.ids, dtype="<u4").tobytes() for x in whole.encode_batch(texts, add_special_tokens=False)]
    assert encoder(tokenizer_source()).encode(texts) == expected


def test_id_files_refuse_more_ids_than_two_bytes_hold(docs, tmp_path):
    large = Tokenizer(models.WordLevel({str(i): i for i in range(65_537)}, unk_token="0"))
    large.save(str(tmp_path / "large.json"))
    with pytest.raises(ValueError, match="65,536"):
        id_files.write_ids(docs, str(tmp_path / "ids"), str(tmp_path / "large.json"))
