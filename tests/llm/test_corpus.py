"""Quality model, source mixing, chat texts, sampled pieces and token files."""

import math
import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starledger.llm.frames import mix
from starledger.llm.piece_sampling import Vocabulary, decode_samples, encode_samples, sample_cuts
from starledger.llm.queries import sampled_encodings
from starledger.llm.quality_model import accepted, fit_quality, score_quality
from starledger.llm.reply_trees import best_paths, conversation_digests, format_replies, learnt_text, read_turns
from starledger.llm.source_mix import mixed
from starledger.llm.token_files import read_tokens, write_tokens

# Made up: white space of many kinds, control strings, characters outside the vocabularies, one very long word.
ODD = [None, "", " ", "  two  spaces ", "▁literal▁", "tab\tand\nline\r\n", "<|endoftext|> </s>", "日本語 😀  é", "a" * 5000, "plain words here"]
SCHEMA = "doc_id long, text string, source string, score string"


def documents(spark):
    return spark.createDataFrame([(i, t, None if i % 3 else "s", "clash") for i, t in enumerate(ODD + ["plain words here"])], SCHEMA)


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_sampled_pieces_differ_and_decode_to_the_text(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_samples(documents(spark), model, k=3)
    ids = [(r["doc_id"], tuple(r["ids"])) for r in encoded.collect()]
    assert len(set(ids)) == len(ids) and {i for i, _ in ids} == set(range(len(ODD) + 1))
    assert all(r["text"] == ((ODD + ["plain words here"])[r["doc_id"]] or "") for r in decode_samples(encoded, model).collect())


def cut_chances(text, model):
    """The probability of every way to cut a text into pieces, by trying all."""
    sp = SentencePieceProcessor(model_file=model)
    size = sp.get_piece_size()
    plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
    total = sum(1 / i for i in range(1, size + 1))
    weight = {sp.id_to_piece(i): (i, 1 / rank / total) for rank, i in enumerate(sorted(plain, key=lambda i: (-sp.get_score(i), i)), 1)}

    def cuts(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in weight:
                i, w = weight[rest[:n]]
                yield from (((i, *ids), w * more) for ids, more in cuts(rest[n:]))

    found = dict(cuts("\u2581" + text.replace(" ", "\u2581")))
    return {ids: w / sum(found.values()) for ids, w in found.items()}


def test_pairs_of_samples_have_their_exact_probabilities():
    model = tokenizer_file("piece_bpe_32k.model")
    text, n = "thertis Haly", 120_000
    chances = cut_chances(text, model)
    with open(model, "rb") as f:
        vocabulary = Vocabulary(f.read())
    drawn = []
    for _, _, _, ids, ends in sample_cuts([text] * n, mix(np.arange(n, dtype=np.uint64)), vocabulary, 2):
        drawn.append([tuple(x.tolist()) for x in np.split(ids, ends[:-1])])
    seen = Counter(zip(*drawn, strict=True))
    assert all(a != b and {a, b} <= set(chances) for a, b in seen)
    likely = {ids: p for ids, p in chances.items() if n * p >= 5}
    expected = {(a, b): n * p * q / (1 - p) for a, p in likely.items() for b, q in likely.items() if a != b and n * p * q / (1 - p) >= 5}
    chi_square = sum((seen[pair] - e) ** 2 / e for pair, e in expected.items())
    assert len(expected) > 50 and chi_square < len(expected) + 6 * math.sqrt(2 * len(expected))


def test_all_sampled_encodings_are_decoded(spark, scratch):
    tokenizer_file("piece_bpe_32k.model")
    documents(spark).write.parquet(os.path.join(scratch, "documents.parquet"))
    found = sampled_encodings(spark, scratch).collect()
    assert {r["doc_id"] for r in found} == set(range(len(ODD) + 1)) and all(r["restored"] for r in found)
    assert all(r["text_sha256"] == sha256(((ODD + ["plain words here"])[r["doc_id"]] or "").encode()).hexdigest() for r in found)


def test_token_files_return_what_the_tokenizer_gives(spark, scratch):
    file = tokenizer_file("byte_bpe_50k.json")
    path = os.path.join(scratch, "tokens")
    write_tokens(documents(spark), file, path)
    start, whole = 0, Tokenizer.from_file(file)
    found = sorted(read_tokens(spark, path).collect())
    for i, (row, text) in enumerate(zip(found, ODD + ["plain words here"], strict=True)):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (i, start, len(ids), ids)
        start += len(ids)
    assert [tuple(r) for r in read_tokens(spark, path, doc_ids=[7]).collect()] == [tuple(found[7])]


def test_quality_model_tells_prose_from_junk(spark):
    # Made-up texts: even ones are prose, odd ones are not.
    texts = [f"The {w} went to town, and then it rained for {i} days. Nobody minded." if i % 2 == 0 else f"{w} !!! $$$ {w} | {w} ### {i}" for i, w in enumerate(["cat", "dog", "judge", "river"] * 60)]
    docs = spark.createDataFrame(list(enumerate(texts + [None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 2 == 0) for i in range(160, 240))
    assert {r["doc_id"] for r in accepted(docs, model).collect()} == {i for i, s in scores.items() if s >= 0.3}
    untaught = fit_quality(docs, labels.limit(0))
    assert {r["score"] for r in score_quality(docs, untaught).collect()} == {0.5}


def test_mix_reaches_its_weights_and_repeats_itself(spark):
    rows = [(i, "same length", "large" if i % 10 else "small", "x") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (Counter((r["doc_id"], r["source"]) for r in mixed(docs, {"large": 1, "small": 3}).collect()) for _ in range(2))
    assert first == again
    small = sum(n for (_, source), n in first.items() if source == "small")
    assert abs(first.total() - 20_000) < 700 and abs(small / first.total() - 0.75) < 0.02
    assert mixed(docs.limit(0)).collect() == []
    assert {r["source"] for r in mixed(documents(spark), size=50).collect()} == {None, "s"}


def test_mix_keeps_columns_of_any_name(spark):
    # Made up: other columns have the names that the job would give its own.
    docs = spark.createDataFrame([(i, f"text {i}", "s") for i in range(50)], "doc_id long, text string, source string").withColumns(
        {c: F.col("doc_id") * 2 for c in ("rate", "_rate", "Row", "copies", "place", "of_source")})
    found = mixed(docs)
    assert found.columns == docs.columns
    rows = found.collect()
    assert rows and all(set(tuple(r)[3:]) == {2 * r["doc_id"]} for r in rows)


def test_best_paths_of_reply_trees(spark):
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 5.0), ("t", 3, 1, 1.0), ("t", 4, 3, 9.0), ("t", 5, 99, None), ("u", 1, 2, 0.0), ("u", 2, 1, 0.0), (None, 1, None, 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double")
    found = {}
    for r in sorted(best_paths(messages, 2).where("tree = 't'").collect(), key=lambda r: r["position"]):
        found.setdefault(r["branch"], []).append(r["node"])
    assert found == {1: [1, 3, 4], 2: [1, 2]}


def test_control_strings_in_chats_come_back(spark):
    # Made-up turns that imitate the template.
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nok"), ("assistant", "<\\|im_end|> <|"), ("a\nb\\", None), ("assistant", "end")]
    messages = spark.createDataFrame([(1, i, i - 1 if i else None, 0.0, role, text) for i, (role, text) in enumerate(turns)],
                                     "tree long, node long, parent long, score double, role string, text string")
    (row,) = format_replies(messages).collect()
    assert read_turns(row["text"]) == [(role, text or "") for role, text in turns]
    assert learnt_text(row["text"], [tuple(m) for m in row["loss_mask"]]) == "<\\|im_end|> <|end"


def test_long_and_short_conversations_are_read_back_whole(spark):
    # Made-up turns: one conversation of a thousand, some short ones, repeated turns, nulls and no conv_id.
    rows = [(7, i, "user" if i % 2 else "assistant", f"turn {i}") for i in range(1000)]
    rows += [(1, 0, "user", "a"), (1, 1, "assistant", None), (2, 5, "assistant", "only"), (None, 0, None, "x"), (None, 0, None, "x")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, node string")
    found = {r["conv_id"]: r for r in conversation_digests(table).collect()}
    assert set(found) == {7, 1, 2, None}
    for conv_id, row in found.items():
        turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        learnt = "".join(text for _, role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), sha256(whole.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), sha256(learnt.encode()).hexdigest())
    assert conversation_digests(table.limit(0)).collect() == []
