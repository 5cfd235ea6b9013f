"""Token tables, pieces, length totals and packing against plain encoders and sums."""

import io
import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from roadtrace.llm import token_table
from roadtrace.llm.packing import best_fit, pack_documents
from roadtrace.llm.piece_encoder import PieceEncoder, decode_pieces, default_model, encode_pieces
from roadtrace.llm.token_counts import length_histogram, token_lengths, totals_at
from roadtrace.llm.token_encoder import TokenEncoder, default_tokenizer

from .odd_texts import ODD, odd_docs, running_text


def plain_ids(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("kept", [3, 100_000])
def test_encoder_equals_whole_text_encoding(kept):
    coder = TokenEncoder(default_tokenizer(), kept)
    for text in [*(t for _, t in ODD), "a b", " a", "a ", "\n", "a.\nb c", "a\n\nb", "'s it's 's", "x1 2y ...", "a \n b"]:
        assert np.frombuffer(coder.encode(text or ""), coder.dtype).tolist() == plain_ids(text), text


@pytest.mark.parametrize("first, second", [
    ("x one\ntwo", "x one \ntwo"),  # a space before a line break
    ("the dogs' tail", "the dogs', tail"),  # marks that join the apostrophe
])
def test_ids_do_not_depend_on_earlier_texts(first, second):
    coder = TokenEncoder(default_tokenizer())
    for text in (first, second):
        assert np.frombuffer(coder.encode(text), coder.dtype).tolist() == plain_ids(text)


def test_many_lines_without_a_space():
    coder = TokenEncoder(default_tokenizer())
    text = "two words\n" + "\n".join(["one"] * 5000)
    assert np.frombuffer(coder.encode(text), coder.dtype).tolist() == plain_ids(text)


@pytest.mark.parametrize("top", [1, 256, 2**16, 2**24, 2**32])
def test_variable_length_code_restores_ids(top):
    ids = np.random.default_rng(top).integers(0, top, 1003, dtype=np.uint64).astype(np.uint32)
    for part in (ids, ids[:4], ids[:1], ids[:0]):
        assert (token_table.unpack(*token_table.pack(part), len(part)) == part).all()


def test_token_table_round_trip(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    token_table.write_token_table(odd_docs(spark), path, default_tokenizer())
    read = token_table.with_starts(token_table.read_token_table(spark, path), spark.read.parquet(f"{path}/shards"))
    rows = sorted(read.collect(), key=lambda r: (r.shard, r.position))
    assert [r.doc_id for r in rows] == sorted(i for i, _ in ODD)
    start = 0
    for row, (_, text) in zip(rows, sorted(ODD, key=lambda d: d[0])):
        assert np.frombuffer(row.ids, "<u4").tolist() == plain_ids(text) + [0]
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens


def test_rows_without_an_id_are_encoded_and_packed(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    docs = odd_docs(spark, [(None, "river stone"), (5, "cloud"), (None, None)])
    token_table.write_token_table(docs, path, default_tokenizer())
    read = sorted(token_table.read_token_table(spark, path).collect(), key=lambda r: (r.shard, r.position))
    assert [(r.doc_id, r.n_tokens) for r in read] == [(None, 1), (None, 3), (5, 2)]
    packed = pack_documents(token_lengths(docs, default_tokenizer())).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in packed) == [(0, 1), (0, 3), (5, 2)]


def test_token_table_of_no_documents(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    token_table.write_token_table(odd_docs(spark, []), path, default_tokenizer())
    assert token_table.read_token_table(spark, path).count() == 0


def library_search(tmp_path):
    """The library's own best-path search over the same pieces and scores."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    path = os.path.join(tmp_path, "search.model")
    with io.open(path, "wb") as file:
        file.write(model.SerializeToString())
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_pieces_equal_the_librarys_best_path(tmp_path):
    library, coder = library_search(tmp_path), PieceEncoder(default_model())
    for text in ["one more day", "Unbelievable, isn't it?", "naïve café", "a  b", running_text(1, 30)]:
        assert sum(coder.scores[i] for i in coder.encode(text)) == sum(coder.scores[i] for i in library.encode(text))


def test_streaming_search_commits_the_path_of_a_full_search():
    coder = PieceEncoder(default_model())
    text = "unendlichewortketteohneleerzeichen" * 40
    runs = list(coder.search(text))
    assert len(runs) > 5
    model = sentencepiece.SentencePieceProcessor(model_file=default_model())
    best = [0.0] + [-1e18] * len(text)
    for at in range(len(text)):
        for end in range(at + 1, min(len(text), at + coder.longest) + 1):
            piece = model.piece_to_id(text[at:end])
            if piece != model.unk_id():
                best[end] = max(best[end], best[at] + coder.scores[piece])
    assert sum(coder.scores[i] for run in runs for i in run) == best[-1]


def test_paths_that_never_meet_are_followed_seldom(monkeypatch):
    followed = []
    meeting = PieceEncoder._meeting
    monkeypatch.setattr(PieceEncoder, "_meeting", staticmethod(
        lambda reached, back, done: followed.append(len(back)) or meeting(reached, back, done)))
    coder = PieceEncoder(default_model())
    for length in (5_000, 40_000):
        followed.clear()
        assert coder.decode(coder.encode("-" * length)) == "-" * length
        assert sum(followed) < 4 * length


def test_pieces_decode_to_the_text(spark):
    encoded = encode_pieces(odd_docs(spark), default_model())
    assert all(r.restored for r in encoded.collect())
    decoded = {r.doc_id: r.text for r in decode_pieces(encoded, default_model()).collect()}
    assert decoded == {i: t or "" for i, t in ODD}
    assert encode_pieces(odd_docs(spark, []), default_model()).count() == 0


def test_length_totals_equal_sums(spark):
    lengths = [len(plain_ids(t)) for _, t in ODD]
    histogram = length_histogram(token_lengths(odd_docs(spark), default_tokenizer()))
    for row in histogram.collect():
        limit = row.n_tokens
        assert row.documents == lengths.count(limit)
        assert row.longer_or_equal == sum(n >= limit for n in lengths)
        assert row.kept_tokens == sum(min(n, limit) for n in lengths)
        assert row.lost_tokens == sum(max(n - limit, 0) for n in lengths)
        assert row.share_below == pytest.approx(sum(n < limit for n in lengths) / len(lengths))
    for limit in (0, 100, 10**6):
        assert totals_at(histogram, limit).head()[:2] == (
            sum(min(n, limit) for n in lengths), sum(max(n - limit, 0) for n in lengths))
    assert length_histogram(token_lengths(odd_docs(spark, []), default_tokenizer())).count() == 0


def test_best_fit_uses_gaps_and_shrinks_bins():
    placed = best_fit(np.array([90, 60, 40, 10, 5]), (50, 100))
    assert placed.bin.tolist() == [0, 1, 1, 0, 2]
    assert placed.capacity.tolist() == [100, 100, 50]


def test_long_sequences_are_kept_for_long_pieces():
    sizes = np.array([8000, 3900, *[500] * 40, *[12] * 60])
    placed = best_fit(sizes)
    assert sorted(set(placed.capacity.tolist())) == [512, 4096, 8192]
    assert (placed.capacity == 8192).sum() == 1
    alike = best_fit(np.full(1000, 300))  # nothing would fill the gaps of the shortest sequences
    assert 300_000 / alike.capacity.sum() > 0.85


def test_packing_places_every_token_once(spark):
    rows = [(i, n) for i, n in enumerate([0, 1, 700, 8192, 30000, None, *range(1, 3000, 7)])] + [(2, 700)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long"), docs_per_group=100).collect()
    assert sum(r.n_tokens for r in packed) == sum((n or 0) + 1 for _, n in rows)
    bins = {}
    for r in packed:
        bins.setdefault((r.bin_id, r.capacity), []).append((r.offset, r.n_tokens))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), pieces in bins.items():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= capacity and capacity in (512, 1024, 2048, 4096, 8192)
    assert pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
