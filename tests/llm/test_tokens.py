import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from piste.llm.packing import WordIds, best_fit, pack_documents
from piste.llm.piece_codec import decode_ids, encode_documents
from piste.llm.pieces import Pieces
from piste.llm.token_counts import count_tokens
from tests.llm.corpus import by_id, frame, odd_texts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def unigram():
    """The library's own unigram search over the same pieces and scores."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(PIECES, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    scores = Pieces(PIECES).scores
    for piece in model.pieces:
        piece.score = scores.get(piece.piece, piece.score)
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def test_ids_and_counts_match_the_library(spark, unigram):
    texts = odd_texts() | {50: "Plain English sentences, with 3 numbers.\nAnd  two  blanks; internationalisation!", 51: " lead and trail ", 18: "x" * 300}
    docs = frame(spark, texts)
    expected = {i: unigram.encode(t or "") for i, t in texts.items()}
    encoded = encode_documents(docs, PIECES)
    assert {i: r.ids for i, r in by_id(encoded).items()} == expected
    assert {i: r.n_tokens for i, r in by_id(count_tokens(docs, PIECES)).items()} == {i: len(x) for i, x in expected.items()}
    decoded = encoded.select("doc_id", decode_ids(PIECES)("ids").alias("decoded"))
    assert {i: r.decoded for i, r in by_id(decoded).items()} == {i: (t or "").replace("▁", " ") for i, t in texts.items()}


def test_packing_holds_every_token_once(spark):
    texts = odd_texts()
    tokenizer = Tokenizer.from_file(WORDS)
    pieces = pack_documents(frame(spark, texts), WORDS).collect()
    whole, places = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append(p)
        places[p.sequence_id].append((p.offset, p.length))
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(whole[i], key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(-(-len(ids) // 2048)))
        assert [p.start for p in own] == list(range(0, len(ids), 2048))
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + 2048], "<u4").tobytes())
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048


def test_letters_with_combining_marks_keep_their_ids():
    tokenizer, ids = Tokenizer.from_file(WORDS), WordIds(WORDS)
    for word in ("H\u0331", "J\u030c", "T\u0308", "T\u0344", "W\u030a", "Y\u030a", "NAÏVE"):
        text = f"Plain WORDS\n{word} x{word}Y\tAND More"
        assert ids.encode([text.encode()]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]


def test_best_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 400)
    sequence, offset = best_fit(lengths, 100)
    rooms, expected = [], []
    for n in sorted(lengths, reverse=True):
        open_rooms = [r for r in rooms if r >= n]
        rooms.append((open_rooms and rooms.pop(rooms.index(min(open_rooms))) or 100) - n)
        expected.append(n)
    assert len(set(sequence)) == len(rooms)
    filled = np.bincount(sequence, lengths)
    assert sorted(100 - filled) == sorted(rooms)


@pytest.mark.parametrize("operator", [
    lambda d: count_tokens(d, PIECES), lambda d: encode_documents(d, PIECES), lambda d: pack_documents(d, WORDS)])
def test_empty_table(spark, operator):
    assert operator(frame(spark, [])).count() == 0
