"""The corpus operators against plain computations on small rows made up here."""

import itertools
import math
import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from waybill.llm import exact_dedup, language_id, language_model, licenses, near_dedup, neighbours
from waybill.llm import packing, pieces, quality, token_shards
from waybill.llm.words import WordEncoder, words_of

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LOREM = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix potions near an old stone bridge "

# Invented texts: copies, a near copy, empty and blank ones, marks, accents, one long text.
TEXTS = [LOREM * 3, LOREM * 3, LOREM * 3 + "today", "", None, "  \n", "!!! ???", "Crème brûlée, s'il vous plaît.",
         "one two", "one two", "word " * 5000, "İstanbul ΣΑΣ <|endoftext|> it's 3.5% off", "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "kept apart", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, start int").repartition(3)


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
            for i, t in enumerate(TEXTS)}


def test_word_encoder_equals_the_tokenizer(ids):
    encoder = WordEncoder(TOKENIZER)
    for i, packed in enumerate(encoder.packed(TEXTS)):
        assert np.frombuffer(packed, encoder.dtype).tolist() == ids[i][:-1].tolist()


def test_exact_duplicates(docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, runs=5, fan_in=2).collect()}
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (max(same), len(same), i == max(same))
    assert exact_dedup.exact_duplicates(docs, keep="smallest").where("kept and doc_id = 1").isEmpty()


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, words, percent):
    sets = []
    for text in TEXTS:
        w = words_of(text)
        size = min(words, len(w))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set())
    component = list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in itertools.combinations(range(len(TEXTS)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    rows = near_dedup.near_duplicates(docs, words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [
        (i, len(sets[i]), component[i]) for i in range(len(TEXTS))]


def test_packing_covers_every_id_once(docs, ids):
    rows = sorted(packing.pack_documents(docs, TOKENIZER, sequence_length=64).collect(), key=lambda r: (r.doc_id, r.start))
    for i, own in itertools.groupby(rows, key=lambda r: r.doc_id):
        assert b"".join(bytes(r.ids) for r in own) == ids[i].tobytes()
    sizes = []
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        sizes.append(0)
        for r in own:
            assert r.offset == sizes[-1]
            sizes[-1] += r.length
    assert all(s == 64 or (s < 64 and s & (s - 1) == 0) for s in sizes)


def test_hilbert_neighbours_touch():
    grid = np.array(list(itertools.product(range(8), repeat=3)))
    path = grid[np.argsort(packing.hilbert_key(grid, bits=3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_token_shards_round_trip(spark, docs, ids, tmp_path):
    path = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, path, TOKENIZER, shard_tokens=100)
    start = 0
    for r in sorted(token_shards.read_token_shards(spark, path).collect()):
        assert (r.start, r.n_tokens, bytes(r.ids)) == (start, len(ids[r.doc_id]), ids[r.doc_id].tobytes())
        start += r.n_tokens


def test_wavelet_matrix_access_rank_select():
    x = np.random.default_rng(1).integers(0, 50, 3000).astype("<u2")
    matrix = token_shards.WaveletMatrix.of(x, 16)
    assert (matrix.ids() == x).all()
    for place in range(0, 3000, 97):
        assert matrix.access(place) == x[place]
        assert matrix.rank(7, place) == (x[:place] == 7).sum()
    assert [matrix.select(7, k) for k in range(5)] == np.flatnonzero(x == 7)[:5].tolist()
    assert matrix.select(999, 0) == -1


def test_language_model_matches_one_whole_tree(docs):
    train = F.col("doc_id") % 3 != 1
    rows = {r.doc_id: r for r in language_model.score_texts(docs, train).collect()}
    strings = np.concatenate([language_model.byte_strings(words_of(t)) for i, t in enumerate(TEXTS) if i % 3 != 1])
    distinct, counts = np.unique(strings, return_counts=True)
    tree = language_model.subtree(distinct, counts.astype(float), 0)
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own = language_model.byte_strings(words_of(text))
        expected = language_model.log_chances(own, tree).sum() / math.log(10)
        assert rows[i].score == pytest.approx(expected, rel=1e-5)
        assert rows[i].n_tokens == len(words_of(text)) + 1


def test_byte_model_probabilities_add_up_to_one():
    strings = language_model.byte_strings(words_of(LOREM * 4))
    distinct, counts = np.unique(strings, return_counts=True)
    tree = language_model.subtree(distinct, counts.astype(float), 0)
    for context in (strings[20], strings[3], 0x7A7A7A7A7A00):
        every = (context >> 8 << 8) | np.arange(256)
        assert np.exp(language_model.log_chances(every, tree)).sum() == pytest.approx(1)


def test_nearest_neighbours_find_ties_and_skip_odd_vectors(spark):
    made = np.random.default_rng(4).standard_normal((300, 16))
    made[10] = made[20] = made[30] = made[0]
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    rows += [(300, None), (301, [0.] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [1.])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, block_rows=100, block_queries=4).collect()
    unit = made / np.linalg.norm(made, axis=1)[:, None]
    hits = 0
    for q in range(0, 300, 50):
        scores = unit @ unit[q]
        scores[q] = -9
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:5].tolist()))
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
    assert hits >= 27
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0][:3] == [10, 20, 30]


def test_nearest_neighbours_count_a_repeated_row_once(spark):
    made = np.random.default_rng(5).standard_normal((40, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twice = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<double>")
    found = [{tuple(r) for r in neighbours.nearest_neighbours(v, F.col("vec_id") % 10 == 0).collect()}
             for v in (once, twice)]
    assert found[0] == found[1] and len(found[0]) == 4 * 5


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "text"), ("a/b/c/y.txt", None),
        ("a/b/COPYING", "hello\nLicensed under the Apache License, Version 2.0."), ("z.txt", ""),
        ("a/own.txt", "Licensed under CC BY 4.0.\nmore"), (None, "text"), ("a/vendor/LICENSE", "All rights reserved by its maker."),
        ("a/vendor/lib/a.c", "code"), ("a/blank/LICENSE", " \n")], "path string, text string")
    found = {r.path: (r.licence, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.txt": ("MIT", "a"), "a/b/c/y.txt": ("Apache-2.0", "a/b"),
                     "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"), "z.txt": (None, None),
                     "a/own.txt": ("CC-BY-4.0", "a/own.txt"), None: (None, None),
                     "a/vendor/LICENSE": ("unknown", "a/vendor/LICENSE"), "a/vendor/lib/a.c": ("unknown", "a/vendor"),
                     "a/blank/LICENSE": ("MIT", "a")}


def test_licence_texts_headers_and_tags_are_recognised(spark):
    texts = Path(licenses.__file__).with_name("licence_texts")
    owner = "Copyright (c) 2021 Ada Example and others"  # made up
    files = {f"{f.stem}/LICENSE": (f.stem, f"{owner}\n\n{f.read_text('utf-8')}") for f in texts.glob("*.txt")}
    apache = next(t for t in licenses.NOTICES["Apache-2.0"] if "Unless required" in t)
    mit = (texts / "MIT.txt").read_text("utf-8")
    files |= {
        "src/apache.py": ("Apache-2.0", f"# {owner}\n#\n" + "".join(
            f"# {line.strip()}\n" for line in apache.split("\n")) + "\nimport os\n"),
        "src/mit.c": ("MIT", "/*\n" + "".join(f" * {line}\n" for line in mit.split("\n")[2:]) + " */\n\nint main() {}\n"),
        "src/tag.rs": ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nfn main() {}\n"),
        "src/later.c": ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */\n"),
        "src/name.txt": ("MPL-2.0", "Mozilla Public License Version 2.0\nmore text"),
        "src/wrapped.txt": ("MIT", "A small tool.\nReleased under the\nMIT License.\nIt sorts lines."),
        "src/other.c": (None, "// SPDX-License-Identifier: Zlib\n"),
        "src/prose.txt": (None, "She lost her driving license and asked for permission to walk."),
    }
    rows = [(path, text) for path, (_, text) in files.items()]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {path: licence for path, (licence, _) in files.items()}


def test_best_cuts_equal_all_cuts():
    lattice = pieces.PieceLattice(PIECES, best=5)

    def every(word):
        if not word:
            return [0.]
        return [lattice._pieces[word[:n]][0] + rest for n in range(1, len(word) + 1) if word[:n] in lattice._pieces
                for rest in every(word[n:])]

    text = "the lattice"
    scores = sorted((a + b for a in every("▁the") for b in every("▁lattice")), reverse=True)[:5]
    assert [s for s, _ in lattice.segmentations(text)] == pytest.approx(scores)


def test_forward_pass_knows_the_second_best_cut():
    lattice = pieces.PieceLattice(PIECES, best=2)
    for word in ["▁unquestionably,", "▁größer", "▁x", "▁日本😀", "▁▁▁", "\n", "▁zzqj$$$--77"]:
        cuts = lattice.cuts(word)
        ids, score, gap = lattice.best_cut(word)
        assert score == pytest.approx(cuts[0][0])
        assert gap == pytest.approx(cuts[0][0] - cuts[1][0] if len(cuts) > 1 else float("inf"))
        assert gap < 1e-9 or ids == np.array(cuts[0][1], "<u4").tobytes()


def test_pieces_spell_the_text(docs):
    rows = pieces.segment_texts(docs, PIECES, best=2).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS))) and all(r.round_trip for r in rows)


def test_languages_on_held_out_texts(spark):
    words = {"en": "the and of that with from this have", "de": "der und die nicht auf ist ein mit"}
    made = np.random.default_rng(2)
    rows = [(i, " ".join(made.choice(words[lang].split(), 12)), lang) for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(200, None, "en"), (201, "123 !", "de"), (202, "the and of", None)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                           F.col("doc_id") < 100).collect()
    guess = {r.doc_id: r.lang_pred for r in found}
    assert all(guess[i] == ("en", "de")[i % 2] for i in range(200))
    assert (guess[200], guess[201], guess[202]) == ("und", "und", "en")


def test_junk_scores_below_prose(spark):
    made = np.random.default_rng(3)
    words = ["".join(w) for w in itertools.product(["ka", "lo", "mi", "ter", "un", "so"], repeat=3)]
    prose = [" ".join(made.permutation(words)[:80]) + "." for _ in range(300)]
    junk = [" ".join(w + "$$$" for w in made.permutation(words)[:80]) for _ in range(20)]
    junk += [(" ".join(made.permutation(words)[:80]) + "!!").upper().replace(" ", "!! ") for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(prose + junk + [None])]
    found = {r.doc_id: r.clean for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] for i in range(300)) and not any(found[i] for i in range(300, 341))


def test_repetition_is_seen_at_every_length():
    sentence = "The small boat left the harbour before anyone there was awake. "  # made up, like the words below
    passage = " ".join(f"word{i}" for i in range(600)) + " "
    repeated = [sentence * (n // 11) for n in (300, 500, 20_000)] + [passage * 10]
    varied = " ".join(f"word{i * i % 9973}" for i in range(4000))
    vote = list(quality.LABELLERS).index("repeat_share")
    found = [quality.votes(quality.measures(t))[vote] for t in [*repeated, varied]]
    assert found == [quality.POOR] * 4 + [quality.CLEAN]


def test_votes_do_not_jump_with_length():
    draw = np.random.default_rng(4)
    few = [f"w{i}" for i in draw.integers(0, 55, 402)]
    for text, lengths in (["click!!!"] * 30, (19, 20)), (few, range(396, 403)):
        assert len({quality.votes(quality.measures(" ".join(text[:n]))) for n in lengths}) == 1
    shares = np.array([quality.measures("click!!! " * n) for n in range(60)])
    assert np.abs(np.diff(shares, axis=0)).max() < .1


def test_language_needs_a_letter(spark):
    texts = ["½ ² ①", "12_3", "", None, "the", "и"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(10 + i, LOREM) for i in range(5)]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, F.col("doc_id") >= 10).collect()}
    assert [found[i] for i in range(6)] == [language_id.UNKNOWN] * 4 + ["en"] * 2


@pytest.mark.parametrize("largest", [0, 255, 256, 70_000, 2**32 + 5])
def test_word_counts_of_any_size_travel_whole(largest):
    counts = np.array([3, largest, 0, 1], float)
    assert language_model._counts_of(language_model._pack_counts(counts), 4).tolist() == counts.tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    for result in (exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), quality.score_quality(none),
                   language_id.identify_languages(none, F.lit(True)), packing.pack_documents(none, TOKENIZER),
                   language_model.score_texts(none, F.lit(True)), pieces.segment_texts(none, PIECES),
                   licenses.scan_licenses(spark.createDataFrame([], "path string, text string")),
                   neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))):
        assert result.count() == 0


def test_all_documents_get_the_operators_own_number_of_cuts(spark, tmp_path):
    docs = spark.createDataFrame([(1, LOREM), (2, "")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = pieces.run_segment_texts(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r["rank"]) for r in found) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1)]
    assert all(r.round_trip for r in found)


def test_near_duplicates_let_go_of_words_that_packing_learned():
    from waybill.llm.near_dedup import sketches
    from waybill.llm.words import word_encoder

    class Tasks:  # hands back the function that the tasks would run
        select = lambda self, *columns: self
        mapInArrow = lambda self, function, schema: function

    word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert list(sketches(Tasks(), 3)(iter([]))) == []
    assert word_encoder.cache_info().currsize == 0


def test_pipeline_stages_hand_texts_to_python_in_short_batches(spark):
    import corpus_pipeline
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([batch.num_rows], pa.int64())})

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.createDataFrame([(1, "a few words", "en")], "doc_id long, text string, lang string")
    try:
        for name, stage in corpus_pipeline.STAGES:
            if name == "exact_dedup":  # runs no Python
                continue
            spark.conf.set(setting, 10_000)
            stage(spark, docs, "")
            found = [r.n for r in spark.range(0, 2500, 1, 1).mapInArrow(sizes, "n long").collect()]
            assert sum(found) == 2500 and max(found) <= 1000, name
        spark.conf.set(setting, 50)
        corpus_pipeline.drop_near_copies(spark, docs, "")
        assert spark.conf.get(setting) == "50"
    finally:
        spark.conf.set(setting, before)
