"""Each training-data operator against a brute-force answer, on small rows with odd ones among them.

All texts, dialogues and secrets here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest

from kestrel.llm import chunks, leaks, mixing, near_duplicates, quality, scoring, secrets, suffixes, tokens

# Columns named like results and helpers must not disturb an operator.
DOCS = "doc_id long, text string, source string, n_words long, start long, kept string, bands int, mix string, document int"
SYLLABLES = "ka lo mi ne ru ta so vi pe do gu ha".split()


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(count)]


def frame(spark, texts, source="a"):
    rows = [(doc_id, text, source, 1, 2, "x", 3, "y", 4) for doc_id, text in texts]
    return spark.createDataFrame(rows, DOCS)


def with_odd_rows(texts):
    """NULL, empty and blank texts, a row without id, a repeated row and a very long text."""
    odd = [(900, None), (901, ""), (902, " \n\t"), (None, "no id here"), (903, " ".join(words(30_000, 99)))]
    return texts + odd + texts[:1]


@pytest.fixture(scope="module")
def copies():
    """A text, near copies of it, an unrelated one that holds a passage of the first, and short ones."""
    base = words(300, 1)
    texts = [(10, " ".join(base)), (11, " ".join(base)), (12, " ".join(base).upper())]
    for doc_id, edits in ((13, 3), (14, 6), (15, 12), (16, 40)):
        changed = list(base)
        for at in random.Random(doc_id).sample(range(300), edits):
            changed[at] = f"new{at}"
        texts.append((doc_id, " ".join(changed)))
    texts.append((20, " ".join(words(80, 2) + base[100:170] + words(90, 3))))
    texts += [(21, "ka lo mi"), (22, "KA  lo\nmi"), (23, "ka lo ne"), (24, " ".join(words(200, 4)))]
    return with_odd_rows(texts)


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def test_near_duplicate_groups_equal_all_pairs(spark, copies):
    sets = {doc_id: shingle_set(text) for doc_id, text in copies if doc_id is not None}
    root = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates.near_duplicates(frame(spark, copies)).collect()
    assert len(rows) == sum(doc_id is not None for doc_id, _ in copies)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (doc_id, len(found), root[doc_id], root[doc_id] == doc_id) for doc_id, found in sets.items()
    }


def test_pairs_are_found_among_documents_that_are_all_nearly_alike(spark):
    # Pairs are 0.87 alike, all other documents 0.79, so every bucket is full of near misses.
    template, texts = words(1000, 20), []
    for pair in range(400):
        draw = random.Random(pair)
        places = draw.sample(range(5, 995, 5), 19)
        for twin, own in enumerate((places[5:12], places[12:])):
            changed = list(template)
            for at in places[:5]:
                changed[at] = f"pair{pair}"
            for at in own:
                changed[at] = f"own{pair}x{twin}"
            texts.append((2 * pair + twin, " ".join(changed)))
    rows = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {row.doc_id: row.component_id for row in rows} == {n: n - n % 2 for n in range(800)}


def test_one_document_of_each_group_stays(spark, copies):
    docs = frame(spark, copies)
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [row.doc_id for row in left.collect()]
    assert ids.count(10) == 1 and not {11, 12, 13, 22} & set(ids) and {20, 21, 23, 24, 900, 901, None} <= set(ids)


def test_repeated_passages_equal_all_windows(spark, copies):
    known = {doc_id: re.findall(r"\S+", (text or "").lower()) for doc_id, text in copies if doc_id is not None}
    rows = [(doc_id, known[doc_id]) for doc_id, _ in copies if doc_id is not None]
    seen = Counter(tuple(text[i : i + 50]) for _, text in rows for i in range(len(text) - 49))
    wanted = defaultdict(set)
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            if seen[tuple(text[i : i + 50])] > 1:
                wanted[doc_id].update(range(i, i + 50))
    found = defaultdict(set)
    for row in suffixes.repeated_passages(frame(spark, copies)).collect():
        found[row.doc_id].update(range(row.start, row.end))
    assert found == wanted and 20 in found


def test_repeated_substrings_are_found_where_they_are(spark, copies):
    texts = {doc_id: (text or "").encode() for doc_id, text in copies}
    rows = chunks.repeated_substrings(frame(spark, copies)).collect()
    assert {10, 11, 20} <= {row.doc_id for row in rows} and not {21, 24, 903} & {row.doc_id for row in rows}
    for row in rows:
        inner = texts[row.doc_id][row.start : row.start + 32]
        assert sum(inner in text for text in texts.values()) > 1


def test_chunks_put_together_are_the_text_and_survive_insertions():
    text = " ".join(words(2000, 5)).encode()
    ends = chunks.chunk_ends(text)
    pieces = [text[a:b] for a, b in zip([0, *ends], ends, strict=False)]
    assert b"".join(pieces) == text and max(map(len, pieces)) <= chunks.MAX_CHUNK_BYTES
    moved = b"inserted " + text
    after = [moved[a:b] for a, b in zip([0, *chunks.chunk_ends(moved)], chunks.chunk_ends(moved), strict=False)]
    assert len(set(pieces) & set(after)) > 0.95 * len(pieces)


def test_leaks_equal_containment_of_every_item(spark, copies):
    items = [(1, " ".join(words(300, 1)[110:140])), (2, " ".join(words(40, 6))), (3, "ka lo mi"), (4, None), (5, ""), (None, "x")]
    items.append((6, " ".join([*words(300, 1)[200:240], "other", "words"])))
    table = spark.createDataFrame([(*item, 7) for item in items], "item_id long, text string, doc_id long")
    wanted = set()
    for doc_id, text in copies:
        for item_id, item in items:
            asked, held = shingle_set(item), shingle_set(text)
            if None not in (doc_id, item_id) and asked and len(asked & held) >= 0.8 * len(asked):
                wanted.add((doc_id, item_id))
    docs = frame(spark, copies)
    assert {(r.doc_id, r.item_id) for r in leaks.benchmark_leaks(docs, table).collect()} == wanted and wanted
    clean = {row.doc_id for row in leaks.without_leaks(docs, table).collect()}
    assert clean == {doc_id for doc_id, _ in copies} - {doc_id for doc_id, _ in wanted}


def test_secret_spans(spark):
    # Made-up credentials.
    key, digest = "xK9vQ2mZ7pLw4RtB8nYc3JhF6dGs", "0123456789ABCDEF0123456789ABCDEF01234567"
    text = f"é Password: 'hunter22' token=ab AKIA{'Q1' * 8} {'0af1' * 6} {digest} {key} some_long_identifier_name_here"
    docs = frame(spark, [(1, text), (2, None), (3, "secret=token = abcdefgh"), (None, "token: abcdef")])
    rows = {row.doc_id: row for row in secrets.secret_spans(docs).collect()}
    assert rows[1].spans == ",".join(
        f"{kind}:{text.index(part)}:{text.index(part) + len(part)}"
        for kind, part in (
            ("assign", "Password: 'hunter22"),
            ("access", "AKIA" + "Q1" * 8),
            ("hex", "0af1" * 6),
            ("random", key),
        )
    )
    base = rows[1].spans.rpartition(",")[0]
    assert rows[1].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert (rows[2].spans, rows[3].n_assign, rows[None].n_assign) == ("", 0, 1)
    cleaned = {row.doc_id: row.text for row in secrets.without_secrets(docs).collect()}
    assert key not in cleaned[1] and "hunter22" not in cleaned[1] and digest in cleaned[1] and cleaned[2] is None


def test_random_strings_without_digits_short_ones_and_ends_of_paths():
    # Made-up credentials.
    letters, short, last = "xKqvZmwLpTrBnYcJhFdGsQkVzXwPjRtM", "x9Kq2vZ7mLp4TrB8", "q7XzK2vJ9wLp4TrB8nYc"
    text = f"{letters} then {short} at com/users/documents/download/{last} and com/users/{letters}/files"
    found = [text[start:end] for start, _, end in secrets.find_secrets(text, secrets.read_vocabulary())]
    assert [part.rpartition("download/")[2] for part in found] == [letters, short, last, letters]
    pair = f"AKIA{'Q1' * 8}/{last}"
    assert [pair[start:end] for start, _, end in secrets.find_secrets(pair, secrets.read_vocabulary())] == pair.split("/")
    plain = "internationalization 2024-01-01T00 com/users/documents/download/report2024 some_long_identifier_name_here"
    assert secrets.find_secrets(plain, secrets.read_vocabulary()) == []


def quality_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    repeated = {i + k for i in range(len(found) - 4) if seen[tuple(found[i : i + 5])] > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(spark, copies):
    line = " ".join(words(12, 7))
    texts = [*copies, (30, f"{line}\n{line}\n\n{line} é"), (31, " ".join(f"{w}###" for w in words(60, 8))), (32, "a\x1cb " * 20)]
    rows = quality.quality_verdicts(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    by_id = dict(texts)
    for r in rows:
        counts = quality_counts(by_id[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
    kept = {r.doc_id for r in rows if r.kept}
    assert {10, 20, 24, 903} <= kept and not {30, 31, 900, 901} & kept
    assert {r.doc_id for r in quality.good_documents(frame(spark, texts)).collect()} == kept


def test_a_poor_vote_that_other_rules_contradict_is_outvoted(spark):
    clean = [(n, " ".join(words(80, 100 + n))) for n in range(150)]
    # Deliberately corrupted text, made up for the test.
    junk = [(n, " ".join(f"{word}###" for word in words(80, 100 + n))) for n in range(150, 180)]
    capitals = [(n, " ".join(words(80, 100 + n)).upper()) for n in range(180, 190)]
    table = [(190, " ".join(word + " |" * (n % 4 == 0) for n, word in enumerate(words(80, 290))))]
    unspaced = [(191, " ".join("".join(words(8, 300 + n)) + "," for n in range(40)))]
    rows = quality.quality_verdicts(frame(spark, clean + junk + capitals + table + unspaced)).collect()
    assert {r.doc_id for r in rows if not r.kept} == {doc_id for doc_id, _ in junk}


def test_every_source_stays_within_a_block_of_its_weight(spark):
    sizes = {"a": 4000, "b": 2000, "c": 1000, None: 500}
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            rows.append((doc_id, source, "clash"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix string")
    mixed = mixing.mix_sources(docs, {"a": 5, "b": 3, "c": 1.5, "": 0.5}, block_rows=10).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(1, doc_id + 1))
    slots = {r.mix.slot: r.source for r in mixed}
    assert len({(r.mix.slot, r.mix.place) for r in mixed}) == len(mixed)
    read = Counter()
    for slot in range(600):
        read[slots[slot]] += 1
        for source, weight in (("a", 0.5), ("b", 0.3), ("c", 0.15), (None, 0.05)):
            assert abs(read[source] - weight * (slot + 1)) < 1


@pytest.mark.parametrize("weights", [{"a": 2, "b": 1}, dict(zip("abcdefghij", (31.7, 23.1, 13.3, 9.7, 7.9, 5.3, 3.7, 2.9, 1.7, 0.7)))])
def test_no_source_drifts_from_its_weight_over_many_slots(spark, weights):
    total = sum(weights.values())
    sizes = spark.createDataFrame([(name, int(20_000 * weight / total)) for name, weight in weights.items()], "source string, n_rows long")
    rows = mixing.mixing_schedule(sizes, weights, block_rows=1).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(len(rows))) and len(rows) >= 19_900
    read = Counter()
    for row in rows:
        assert row.block == read[row.source]
        read[row.source] += 1
        assert all(abs(read[name] - weight / total * (row.slot + 1)) < 1 for name, weight in weights.items())


def test_rows_that_share_or_lack_an_id_are_mixed_alike_in_every_run(spark):
    rows = [(n % 3 or None, f"s{n % 2}", f"text {n}") for n in range(300)]

    def order(rows, tasks):
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(tasks)
        return [(row.text, row.mix) for row in mixing.mix_sources(docs, block_rows=7).collect()]

    assert order(rows, 2) == order(rows[::-1], 5)


def test_ordinary_word_order_scores_higher(spark):
    draw = random.Random(9)
    follow = {word: draw.sample(words(60, 10), 2) for word in words(60, 10)}

    def text(length):
        row = [draw.choice(list(follow))]
        while len(row) < length:
            row.append(draw.choice(follow[row[-1]]))
        return row

    weights = scoring.fit_weights(frame(spark, with_odd_rows([(n, " ".join(text(400))) for n in range(1, 300)])))
    held_out = [text(200) for _ in range(20)]
    mixed = [draw.sample(row, len(row)) for row in held_out]
    texts = [(n, " ".join(row)) for n, row in enumerate(held_out + mixed)] + [(90, None)]
    scores = {r.doc_id: r for r in scoring.pseudo_likelihoods(frame(spark, texts), weights).collect()}
    assert sum(scores[n].per_word > scores[n + 20].per_word for n in range(20)) >= 19
    assert (scores[90].n_words, scores[90].log_likelihood, scores[90].per_word) == (0, 0.0, None)


def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    draw = random.Random(11)
    letters = "abcdeEThe  's't\n\t!?.-=_0123é²½一二и\x1c\x85　👍́'ll're\r"
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 80))) for _ in range(500)]
    texts += ["a<|endoftext|> b", "!" * 3000, " " * 500, " ".join(words(5000, 12)), ""]
    rows = tokens.token_counts(frame(spark, [*enumerate(texts), (None, None)])).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] if row.doc_id is not None else ""
        count = len(known.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 512)


@pytest.mark.parametrize("unit", ["QmFzZTY0", "ab#cd$e", "漢字"])
def test_unbroken_texts_are_judged_in_seconds(spark, unit):
    text = unit * (1_000_000 // len(unit))
    begun = time.monotonic()
    row = quality.quality_verdicts(frame(spark, [(1, text)])).first()
    assert time.monotonic() - begun < 60
    assert (row.n_words, row.word_chars, row.kept) == (1, len(text), False)
