"""Token alignment against both libraries' whole-text encoding and a comparison of every two tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitepulse.llm.token_alignment import (
    BYTE_FILE, PIECE_FILE, SEGMENT, Tokenizers, align, align_tokens, token_alignment_job,
)

# Made-up texts: null, empty, white space of all kinds, control strings, other scripts, the piece vocabulary's own mark.
TEXTS = [None, "", " ", "  ", "a", "Hello world", "trailing  ", " leading", "a \t\n b", "x\r\ny \r z", "tab\tand　wide  space",
         "<s>[INST]</s><|endoftext|>", "naïve façade 東京 🦊🦊", "one ▁ mark", "\x00\x1c. .\x1d", "it's they'll", "a" * 5000,
         "Hello world", "café ﬁn Ω", "1,234.5 == 1e-9"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{BYTE_FILE}", encoding="utf-8") as a, open(f"{folder}/{PIECE_FILE}", "rb") as b:
        return a.read(), b.read()


@pytest.fixture(scope="module")
def both(files):
    return Tokenizers(*files)


def expected(texts, files):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, digest of the groups."""
    whole, pieces = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    whole.encode_special_tokens = True
    from sitepulse.llm.bpe import _byte_characters

    as_byte, aligned = _byte_characters(), []
    for text in texts:
        a = whole.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text or "")
        bytes_a = [bytes(as_byte[c] for c in whole.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [pieces.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = np.cumsum(list(map(len, bytes_a))), np.cumsum(list(map(len, bytes_b)))
        links = [(x, y) for x, e, m in zip(a, ends_a, bytes_a) for y, f, n in zip(b, ends_b, bytes_b) if e - len(m) < f and f - len(n) < e]
        cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
        groups = [",".join(str(x) for x, e in zip(a, ends_a) if low < e <= high) + "|" + ",".join(
            str(y) for y, f in zip(b, ends_b) if low < f <= high) for low, high in zip([0, *cuts], cuts)]
        aligned.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(a, b, len(groups), len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in aligned]


@pytest.mark.parametrize("frequent", [0, 20, 250_000])
def test_texts(spark, files, frequent):
    docs = spark.createDataFrame([(i % 17, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, n long")
    rows = align_tokens(docs, *files, frequent_pairs=frequent).collect()
    assert sorted(tuple(r)[1:] for r in rows) == sorted(expected(TEXTS, files))


def test_documents_table(spark, data_dir, files):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 900").limit(40).collect()
    rows = align_tokens(spark.createDataFrame(docs), *files).collect()
    want = dict(zip((r.doc_id for r in docs), expected([r.text for r in docs], files)))
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want


def test_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert token_alignment_job(spark, scratch).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_links_of_any_two_lists(first, second):
    ends = [np.array(sorted(e | {61})) for e in (first, second)]
    a, b, common_a, common_b = align(*ends)
    starts = [np.concatenate([[0], e[:-1]]) for e in ends]
    want = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1]))
            if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
    assert sorted(zip(a.tolist(), b.tolist())) == want
    assert ends[0][common_a].tolist() == ends[1][common_b].tolist() == sorted((first & second) | {61})


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab .'s1é\n\t\r　\x1c東"), min_size=1, max_size=30))
def test_segments_encode_like_whole_texts(both, text):
    segments = SEGMENT.findall(" " + text)
    a, _, b, _ = both.encode(segments)
    assert "".join(segments) == " " + text
    assert a.tolist() == both.bytes.encode_ordinary(" " + text)
    assert b.tolist() == both.pieces.encode(text)
