"""Array helpers and token files, without Spark: compared with plain Python and with exact round trips."""

import io
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from casetrends.llm import attention, exact, language, leaks, near, packing, tokens, toxicity, urls
from casetrends.llm.text import encode, slices, span_hashes, tokenizer, utf8, words

#: Made up for the tests: nulls, odd white space, long runs, characters of several bytes.
ODD = ["", None, " ", "a  b", " a  b", "x  y", "it's  <|endoftext|> don't\n\n b \t c", "a" * 5000, "é è ñ ß", "a\x01b \x01 c",
       "1 2 33 !! ??", " \n x ", "one two three four five six"]


def test_words_and_hashes():
    data, rows = utf8(pa.array(ODD))
    starts, ends, first = words(data, rows)
    found = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    want = [re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) for text in ODD]
    assert found == [word for own in want for word in own]
    assert np.diff(first).tolist() == [len(own) for own in want]
    hashes = span_hashes(data, starts, ends)
    assert len(set(hashes.tolist())) == len(set(found))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    ids, rows = encode(path, *utf8(pa.array(ODD)))
    for text, a, b in zip(ODD, rows[:-1], rows[1:]):
        assert ids[a:b].tolist() == tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_slices_hold_every_row():
    batch = pa.RecordBatch.from_pydict({"text": pa.array(ODD)})
    parts = list(slices(batch, "text", 10))
    assert [x for part in parts for x in part["text"].to_pylist()] == ODD and len(parts) > 3


def test_fingerprints_combine():
    left, right = os.urandom(5000), os.urandom(3333)
    both = np.frombuffer(left + right + left + right, np.uint8)
    whole, a, b = exact.fingerprints(both, np.array([0, 8333, 13333, 16666]))
    assert (exact.combine(a, 5000, b) == whole).all()


def test_huffman_round_trip_with_limited_codes():
    draw = np.random.default_rng(3)
    counts = np.r_[2 ** np.arange(30), np.zeros(5, int), np.ones(500, int)]
    lengths = tokens.code_lengths(counts)
    assert lengths.max() == tokens.MAX_BITS and (lengths[30:35] == 0).all()
    assert sum(2.0 ** -n for n in lengths[lengths > 0]) <= 1
    codes, symbol, bits = tokens.canonical(lengths)
    ids = draw.choice(np.flatnonzero(counts), 3000).astype(np.int32)
    rows = np.array([0, 0, 1, 700, 3000])
    payload, blocks = tokens.pack(ids, rows, lengths, codes)
    back = tokens.unpack(pa.array(payload, pa.binary()), pa.array([x.tolist() for x in blocks], pa.list_(pa.int64())),
                         np.diff(rows), symbol, bits)
    assert (back == ids).all()


def test_phrases_match_a_plain_parse():
    reference, text = b"the cat sat on the mat ", "the hat sat on a cat"
    count, rest = 0, text.encode()
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in reference), 1)
        count, rest = count + 1, rest[size:]
    assert language.phrases(pa.array([text]), (reference,))[0, 0] == count


def test_disguised_words_are_restored():
    # Letter costs as if every letter followed every other alike; the insults are made up for the test.
    costs = np.full((27, 27), np.log(27))
    for word, want in (("m0r0n", "moron"), ("m-o-r-o-n", "moron"), ("tr@sh", "trash"), ("été", "été"), ("less", "less")):
        assert toxicity.restore(word, costs.tolist()) == want


def test_edit_distance_to_any_part():
    draw = random.Random(1)
    for _ in range(200):
        pattern, text = ([draw.randrange(4) for _ in range(draw.randrange(low, 9))] for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, x in enumerate(pattern):
            new = [i + 1]
            for j, y in enumerate(text):
                new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
            row = new
        mask = {}
        for k, x in enumerate(pattern):
            mask[x] = mask.get(x, 0) | 1 << k
        assert leaks.edits(mask, len(pattern), text)[0] == min(row)


def test_edited_passages_are_found():
    draw = random.Random(2)
    vocabulary = [f"w{k}" for k in range(500)]
    passages = [draw.choices(vocabulary, k=30) for _ in range(50)]
    texts = []
    for passage in passages:
        edited = list(passage)
        for _ in range(5):
            edited[draw.randrange(30)] = draw.choice(vocabulary)
        texts.append(" ".join(draw.choices(vocabulary, k=40) + edited + draw.choices(vocabulary, k=40)))
    items = leaks.Items([" ".join(x) for x in passages])
    found = leaks.find(pa.array([*texts, None, "", " ".join(draw.choices(vocabulary, k=300))]), items)
    assert sum(i in [x[0] for x in own] for i, own in enumerate(found[:50])) >= 47
    assert found[50:] == [[], [], []]


def test_packing_fills_sequences():
    sizes = np.random.default_rng(1).integers(1, 4097, 3000)
    bins = packing.improve(packing.best_fit(sizes), sizes)
    assert sorted(i for own in bins for i in own) == list(range(3000))
    assert max(sizes[own].sum() for own in bins) <= 4096
    assert len(bins) <= len(packing.best_fit(sizes))
    # Best fit needs three sequences here; exchanging pieces saves none, moving keeps all.
    assert len(packing.improve([[0], [1], [2]], np.array([1000, 1000, 1000]))) == 1


def test_rules_are_confirmed_by_their_text():
    files = urls.rule_files({"com/": "allow", "a.com/x": "block"})
    arrays = [np.load(io.BytesIO(files[part])) for part in ("digests", "bounds", "texts")]
    assert urls.find(["com/", "org/", "a.com/x"], *arrays) == {0: "allow", 2: "block"}
    arrays[2][:] = 0
    assert urls.find(["com/"], *arrays) == {}


def test_overlaps_are_exact():
    sets = [np.array(x, np.uint64) for x in ([1, 2, 3], [2, 3, 4], [9])]
    assert near.overlaps(sets)[0, 1] == 2 and near.overlaps(sets)[0, 2] == 0


def test_attention_predicts_single_ids_and_their_chances_add_up():
    # Made up: the third id of each triple follows from the first; between them always stands the same one.
    first = np.random.default_rng(1).integers(0, 20, 4000)
    ids = np.column_stack([first, np.full(4000, 40), first + 20]).ravel()
    names, counts = ["x"] * 42, np.bincount(ids, minlength=42)
    model = attention.Attention(attention.id_classes(counts, names), *attention.id_codes(counts, names))
    before = model.classes[np.append(41, ids[:-1])]
    model.learn_ids(*np.unique(before * 42 + ids, return_counts=True))
    inputs, targets, _ = attention.windows(ids, np.array([0, len(ids)]), 41)
    batches = [(inputs[at::10], targets[at::10]) for at in range(10)]
    model.train(batches * 40, 0.02)
    score = model.log_probabilities(inputs, targets)
    assert score[(targets >= 20) & (targets < 40)].mean() > np.log(0.5)  # by the id before alone: 0.05

    place = np.repeat(inputs[5:6], 42, axis=0)
    every = np.full(place.shape, -1)
    every[:, 9] = np.arange(42)
    assert abs(np.exp(model.log_probabilities(place, every)[:, 9]).sum() - 1) < 1e-4


def test_products_in_blocks_equal_whole_ones():
    random = np.random.default_rng(1)
    small = random.normal(size=(5, 3))
    for n in (0, 7, attention.ROWS, 3 * attention.ROWS, 3 * attention.ROWS + 1):
        a, b = random.normal(size=(n, 5)), random.normal(size=(n, 4))
        assert np.allclose(attention.product(a, small), a @ small)
        assert np.allclose(attention.product_of_columns(a, b), a.T @ b)


def test_a_batch_in_blocks_has_the_mean_gradients_of_its_parts():
    ids = np.random.default_rng(1).integers(0, 50, 32 * (attention.WINDOW - attention.CONTEXT))
    inputs, targets, _ = attention.windows(ids, np.array([0, len(ids)]), 50)
    names, counts = [chr(97 + k % 26) for k in range(51)], np.ones(51)
    model = attention.Attention(attention.id_classes(counts, names), *attention.id_codes(counts, names))
    model.w["out"] += np.random.default_rng(2).normal(size=model.w["out"].shape).astype(np.float32)
    single = [model.gradients(inputs[k:k + 1], targets[k:k + 1]) for k in range(32)]
    for name, gradient in model.gradients(inputs, targets).items():
        assert np.allclose(gradient, np.mean([x[name] for x in single], axis=0), atol=1e-5)
    alone = np.concatenate([model.log_probabilities(inputs[k:k + 1], targets[k:k + 1]) for k in range(32)])
    assert np.allclose(model.log_probabilities(inputs, targets), alone, atol=1e-4)


def test_windows_score_every_id_once_and_gradients_are_right():
    rows = np.array([0, 1, 60, 160])
    ids = np.random.default_rng(1).integers(0, 50, 160)
    inputs, targets, owner = attention.windows(ids, rows, 50)
    assert np.sort(targets[targets >= 0]).tolist() == np.sort(ids).tolist()
    names = [chr(97 + k % 26) for k in range(51)]
    counts = np.ones(51)
    model = attention.Attention(attention.id_classes(counts, names), *attention.id_codes(counts, names))
    random = np.random.default_rng(2)
    model.w = {name: x + random.normal(size=x.shape) * 0.1 for name, x in model.w.items()}

    def loss():
        wanted = targets[:, attention.CONTEXT:].ravel()
        at = np.flatnonzero(wanted >= 0)
        p = model._forward(model.classes[inputs], np.maximum(wanted, 0))["p"].reshape(len(wanted), attention.DIGITS, -1)
        chosen = np.take_along_axis(p[at], model.digits[wanted[at]][:, :, None], axis=2)[:, :, 0]
        return -np.log(chosen / p[at].sum(axis=2)).sum(axis=1).mean()

    for name, gradient in model.gradients(inputs, targets).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = model.w[name][at], 1e-4
        model.w[name][at] = before + step
        up = loss()
        model.w[name][at] = before - step
        assert abs((up - loss()) / (2 * step) - gradient[at]) < 1e-3
        model.w[name][at] = before
