"""Token, page and chat jobs against the tokenizers library and results worked out by hand; all texts are made up."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabreport.llm import attention_model, encoding, queries, token_files
from tabreport.llm.attention_model import score_documents
from tabreport.llm.encoding import tokenizer_file
from tabreport.llm.page_text import extract_text, visible_text
from tabreport.llm.quoted_replies import link_replies
from tabreport.llm.sequence_packing import pack_pieces, token_pieces
from tabreport.llm.token_counts import count_tokens
from tabreport.session import work_dir

TEXTS = ["Plain words, here.", None, "", " \n", "a<|endoftext|>B <|ENDOFTEXT|>", "J̌ ẖ", "x y\x1cz", "YT\u0344 T\u0344", "ΣΑΣ İi", "m\x01n \x01", "don't we'll 12345 ...,!!", "日本語 テスト", "aaaaaaaaaaaa " * 3 + "a" * 500, "Plain words, here."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")


@pytest.fixture(scope="module")
def encoded():
    found = Tokenizer.from_file(tokenizer_file()).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    return {i: x.ids for i, x in enumerate(found)}


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_counts_equal_the_library(docs, encoded):
    rows = count_tokens(docs, tokenizer_file()).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(x) for i, x in encoded.items()}
    assert all(r.n_bytes == len((r.text or "").encode()) for r in rows)


def test_files_give_back_all_ids_in_key_order(spark, docs, encoded, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 300)
    monkeypatch.setattr(token_files, "PART_KEYS", 4)
    folder = work_dir(spark, "token-file-test")
    token_files.write_token_files(docs, folder, tokenizer_file(), end_id=1)
    rows = token_files.read_token_files(spark, folder, docs.select("doc_id")).orderBy("doc_id").collect()
    before = 0
    for i, r in enumerate(rows):
        assert (r.doc_id, r.start, ids_of(r.ids)) == (i, before, [*encoded[i], 1])
        before += r.length
    assert token_files.read_token_files(spark, folder, spark.createDataFrame([(99,), (None,)], "doc_id long")).count() == 0


def test_sequences_hold_every_piece_once_and_no_more_than_they_can(docs, encoded):
    pieces = token_pieces(docs, tokenizer_file(), size=16)
    rows = pack_pieces(pieces, groups=1, size=16, documents=3, attention=200 + 56).orderBy("doc_id", "piece").collect()
    whole = {i: [] for i in encoded}
    for r in rows:
        assert r.start == len(whole[r.doc_id])
        whole[r.doc_id] += ids_of(r.ids)
    assert whole == {i: [*x, 0] for i, x in encoded.items()}
    for s in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert len(inside) <= 3 and sum(n for _, n in inside) <= 16 and sum(n * n for _, n in inside) <= 256
        assert all(a + n == b for (a, n), (b, _) in zip(inside, inside[1:], strict=False))


def test_base_scores_and_a_model_that_beats_them_on_held_out_texts(spark):
    pick = np.random.default_rng(1)
    words = [["ono", "sul", "tari"], ["kep", "dro", "vimm"]]
    texts = [" ".join(pick.choice(words[i % 2], 80)) for i in range(60)] + [None, "New"]
    docs = spark.createDataFrame([(i, t, i % 5 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(x for i, w in tokens.items() if i % 5 != 1 for x in w)
    n, v = sum(counts.values()), len(counts)
    rows = score_documents(docs, "held_out", tokenizer_file(), end_id=49407).collect()
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1))) for x in own), rel_tol=1e-9)
    assert sum(r.score - r.base_score for r in rows if r.held_out) > 0


def test_scores_of_a_stored_table(spark, tmp_path):
    texts = [None, "", "the cat sat on the mat", "the dog sat"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.model_scores(spark, str(tmp_path)).collect()}
    assert {i: (r.held_out, r.n_tokens) for i, r in rows.items()} == {
        i: (zlib.crc32(str(i).encode()) % 5 == 1, len((t or "").split()) + 1) for i, t in enumerate(texts)}
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())


def test_frequent_subwords_late_in_a_long_text_have_their_own_class(spark):
    training = spark.createDataFrame([(("the " * 3000 + "zebra " * 500,),)], "row struct<text: string>")
    classes = attention_model.frequent_classes(training, tokenizer_file(), 1)
    late = attention_model.tokens_of(pa.array(["zebra"]), tokenizer_file(), 1).ids[0]
    assert 0 < classes[late] < 4


def test_slopes_are_those_of_the_likelihood():
    pick = np.random.default_rng(3)
    ids, texts = pick.integers(0, 9, 150), np.array([0, 40, 41])
    follows = pick.random((attention_model.CLASSES, attention_model.CLASSES)).astype(np.float32)
    counts = attention_model.Counts(np.arange(10), follows, np.ones(10), np.ones(10))
    model = attention_model.first_attention()
    value = lambda: np.log(attention_model.chances(model, counts, ids, texts, 9)).sum()
    slopes = attention_model.likelihood_slopes(model, counts, ids, texts, 9, block=2)
    for weights, slope in zip(model, slopes, strict=True):
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        weights[at] += 0.01
        more = value()
        weights[at] -= 0.02
        assert math.isclose((more - value()) / 0.02, slope[at], rel_tol=0.02)
        weights[at] += 0.01


def test_layout_of_a_page(spark):
    html = "<title>no</title><h1>A &amp; b</h1><p>one<br>two <b>three</b><p>four<ul><li>x<li>y</ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table><div style='display:none'>no</div><script>'</p>'</script>end"
    assert visible_text(html) == "A & b\n\none\ntwo three\n\nfour\n\n- x\n- y\n\nName       N\nlong name  1\n\nend"
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p hidden>a<p>b")], "page_id int, html string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [None, "", "b"]


def test_a_head_ends_where_the_page_begins():
    head = "<html><head>\n<meta charset=utf-8><title>no</title>\n<noscript><img alt=no></noscript><template><p>no</template>"
    for page in ("<body><p>seen</body>", "<div>seen</div>", "seen", "</head><body>seen", "<img alt=seen>"):
        assert visible_text(head + page) == "seen"


def test_replies_are_linked_to_what_they_quote(spark):
    rows = [(1, 0, "Hello there\nsecond line"), (1, 1, "> hello   THERE\nsure"), (1, 2, "other"), (1, 3, ">> hello there\n> sure\nok"), (1, 3, None), (None, 1, "> a"), (2, 2, "> unknown\nz")]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, text string")
    found = {(r.conv_id, r.turn, r.text, r.reply_to, r.thread, r.depth) for r in link_replies(messages).collect()}
    assert found == {(1, 0, "Hello there\nsecond line", None, 0, 0), (1, 1, "sure", 0, 0, 1), (1, 2, "other", None, 2, 0), (1, 3, "ok", 1, 0, 2), (1, 3, None, 1, 0, 2), (None, 1, "", None, 1, 0), (2, 2, "z", None, 2, 0)}
    assert link_replies(messages.limit(0)).count() == 0


def test_frequent_words_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(encoding, "KNOWN_WORDS", 50)
    pick, encoder = np.random.default_rng(5), encoding.TextEncoder(tokenizer_file())
    asked, lines = [], encoder._encoded_words
    monkeypatch.setattr(encoder, "_encoded_words", lambda words: asked.extend(words) or lines(words))
    for _ in range(6):
        rare = ["".join(pick.choice([*"abcdefgh1,é"], 7)) for _ in range(40)]
        text = " ".join(x for word in rare for x in ("often", word, "it's"))
        ids, _ = encoder.encode(pa.array([text]), 1)
        assert ids.tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 1]
    assert asked.count("often") == asked.count("it's") == 1


def test_training_texts_are_read_once_for_the_model(spark, tmp_path):
    spark.createDataFrame([(i, f"word{i} and more", False) for i in range(8)], "doc_id long, text string, held_out boolean").write.parquet(f"{tmp_path}/docs")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert score_documents(docs.mapInArrow(counted, docs.schema), "held_out", tokenizer_file(), end_id=49407).count() == 8
    # For the size of all texts, for the model, for the words of each chunk and for the scores.
    assert read.value <= 4 * 8
