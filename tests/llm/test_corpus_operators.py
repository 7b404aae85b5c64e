"""Corpus operators against plain Python versions, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlake.llm.chat import INSTRUCTION_TEMPLATE, format_conversations, read_back, segments, valid_order
from incidentlake.llm.html_text import extract_pages, main_text, trained_tree
from incidentlake.llm.line_dedup import drop_repeated_lines
from incidentlake.llm.lm_score import BACKOFF, lm_scores
from incidentlake.llm.mixing import mix_plan, mixed
from incidentlake.llm.near_duplicates import near_duplicates
from incidentlake.llm.packing import _word_tokens, _WordTokens, best_fit, empty_bins, pack
from incidentlake.llm.quality import quality_rules
from incidentlake.llm.toxicity import dictionaries, train
from incidentlake.llm.vectors import vector_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words long, component_id string"


def sentence(rng, n):
    return " ".join(rng.choice(["sun", "moon", "tree", "river", "stone", "cloud", "field", "bird"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared lines, odd texts, NULLs and columns with clashing names."""
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(5, 90)) for _ in range(60)]
    near = [" ".join(["changed", *t.split()[1:]]) for t in texts[:20]]
    shared = "This line is shared by many documents, word for word."
    texts += near + texts[:10] + [f"{sentence(rng, 12)}\n  {shared.upper()} \n{sentence(rng, 5)}" for _ in range(7)]
    texts += [None, "", "  \n\t ", "one", "One", sentence(rng, 9000)]
    return [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", -1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, k):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def smallest_reachable(ids, linked):
    label = dict.fromkeys(ids)
    label.update({i: i for i in ids})
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {r[0]: shingles(r[1], 4) for r in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, linked)
    found = {r.doc_id: r for r in near_duplicates(docs, shingle_words=4).collect()}
    assert {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()
    }
    assert near_duplicates(empty).count() == 0


def test_lines_shared_by_five_documents_stay_in_the_last(docs, rows, empty):
    found = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    holders = [r[0] for r in rows if "SHARED BY MANY" in (r[1] or "")]
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if "SHARED BY MANY" not in line or i == max(holders)]
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (found[i].text or "") == "\n".join(kept)
        assert found[i].component_id == "x"
    assert drop_repeated_lines(empty).count() == 0


def test_lm_scores_match_counts_without_the_own_document(docs, rows, empty):
    words = {r[0]: [w.lower() for w in WORD.findall(r[1] or "")] for r in rows}
    single = {i: Counter(w) for i, w in words.items()}
    double = {i: Counter(zip(w, w[1:], strict=False)) for i, w in words.items()}
    all_single, all_double = sum(single.values(), Counter()), sum(double.values(), Counter())
    total = all_single.total()
    for row in lm_scores(docs).collect():
        own, score = words[row.doc_id], 0.0
        for before, word in zip([None, *own], own, strict=False):
            pair = (before, word)
            together = all_double[pair] - double[row.doc_id][pair]
            if before is not None and together:
                score += math.log(together / max(all_single[before] - single[row.doc_id][before], together))
            else:
                alone = max(all_single[word] - single[row.doc_id][word], 0.5)
                score += math.log(BACKOFF * min(1, alone / max(total - len(own), 1)))
        assert row.n_words == len(own)
        assert row.log_score == pytest.approx(score, abs=1e-6)
    assert lm_scores(empty).count() == 0


def test_mix_meets_its_targets_and_repeats(docs, rows, empty):
    plan = mix_plan(docs).collect()
    assert sorted(plan) == sorted(mix_plan(docs).collect())
    sizes, taken, targets, largest = Counter(), Counter(), {}, Counter()
    for r in plan:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - target) <= largest[source]
    assert mixed(docs).count() == sum(r.copies for r in plan)
    assert mix_plan(empty).count() == 0


def test_quality_counts_and_verdict(spark, docs, empty):
    rng = random.Random(5)
    repeated = sentence(rng, 10)
    made = [(i, sentence(rng, 60), "en", "a") for i in range(80)]
    made += [(100, " ".join(w + "###" for w in sentence(rng, 60).split()), "en", "a"), (101, f"{repeated} x {repeated} " + sentence(rng, 10), "en", None)]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")).collect()}
    assert all(found[i].kept for i in range(80))
    assert not found[100].kept and found[100].n_symbols == 180 and not found[100].base_failed
    assert found[101].n_repeat_words == 20 and found[101].base_failed
    odd = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert len(odd) == docs.count() and not any(r.kept for r in odd.values() if r.n_words < 20)
    assert quality_rules(empty).count() == 0


def test_quality_limits_of_the_language_bound_a_source(spark):
    # Made-up junk: symbols on every second word or on some, and words of one or of 200 letters.
    rng = random.Random(8)
    made = [(i, sentence(rng, 60), "en", f"s{i % 5}") for i in range(200)]
    made += [(1000 + i, " ".join(w + "#" * (k % 2) for k, w in enumerate(sentence(rng, 60).split())), "en", "junk") for i in range(40)]
    made += [(2000, " ".join(w + "#" * (k % 6 == 0) for k, w in enumerate(sentence(rng, 60).split())), "en", "s1")]
    made += [(2001, " ".join(rng.choice("abcdefghij") for _ in range(60)), "en", "s2")]
    made += [(2002, " ".join("".join(rng.choices("abcdefghij", k=200)) for _ in range(60)), "en", "s3")]
    found = quality_rules(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == set(range(200))


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.12).tolist() for i in range(300)]
    made = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(4)]
    made += [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, vectors[0], None), (404, [None, 1.0], 0), (405, [], 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in made if i < 400}
    linked = [(a, b) for a in usable for b in usable if a < b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.98]
    degree = Counter(x for pair in linked for x in pair)
    expected = smallest_reachable([m[0] for m in made], linked)
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(table).collect()} == {i: (degree[i], expected[i]) for i in expected}
    assert vector_duplicates(table.limit(0)).count() == 0


def test_vectors_travel_once_while_their_label_fits_a_block(spark, monkeypatch):
    from incidentlake.llm import vectors

    deal, dealt = vectors.deal_into_block_pairs, []
    monkeypatch.setattr(vectors, "deal_into_block_pairs", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    rng = random.Random(4)
    table = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(64)], i % 3) for i in range(900)], "vec_id long, embedding array<float>, label int")
    table = table.union(table.where("vec_id < 30").selectExpr("vec_id + 900", "transform(embedding, (x, i) -> float(x * if(i = 5, 1.01, 1)))", "label"))
    expected = sorted((i, int(i < 30 or i >= 900), i % 900) for i in range(930))
    columns = ["vec_id", "n_links", "component_id"]
    assert sorted(map(tuple, vector_duplicates(table).select(*columns).collect())) == expected
    assert dealt[0].count() == 930
    # Blocks and steps of a few vectors find the same links.
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 64 * 50)
    monkeypatch.setattr(vectors, "PAIRS", 500)
    assert sorted(map(tuple, vector_duplicates(table).select(*columns).collect())) == expected


def test_chat_text_reads_back_exactly(spark):
    # Made-up turns that use the template's own control strings, halves of them and backslashes.
    pieces = [*INSTRUCTION_TEMPLATE.control_strings(), "\\", "<", "/", "s>", "[", "INST]", "a", "\n", ""]
    rng = random.Random(2)
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "system", "tool[/ROLE]", ""]), "".join(rng.choices(pieces, k=6))) for _ in range(4)]
        assert read_back("".join(t for t, _ in segments(turns, INSTRUCTION_TEMPLATE)), INSTRUCTION_TEMPLATE) == turns
    assert valid_order(["system", "user", "assistant"], INSTRUCTION_TEMPLATE)
    assert not valid_order(["assistant", "user"], INSTRUCTION_TEMPLATE) and not valid_order([], INSTRUCTION_TEMPLATE)
    table = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", None), (None, None, None, "x")], "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in format_conversations(table).collect()}
    start, length = found[1].loss_spans[0]
    assert found[1].formatted[start : start + length] == "b" and found[1].valid and not found[None].valid


def test_packing_fills_sequences_without_gaps(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    sequences, lengths = defaultdict(list), Counter()
    for r in pack(docs, path).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    assert lengths == {r[0]: len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_word_wise_ids_are_those_of_the_whole_text():
    words = _WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(7)
    pieces = [" ", " ", "\n", "\t", "\u3000", "\xa0", "a", "b", "'s", "1", ".", "é", "<|endoftext|>"]
    texts = ["\u3000 \xa0 \xa0 a"] + ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(20_000)]
    assert words.ids(texts) == words._encode(texts)


def test_words_are_encoded_once_for_all_tasks_of_a_worker(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["the sun and the moon", "a  run \n of spaces", ""]
    expected = _WordTokens(path)._encode(texts)
    assert _word_tokens(path).ids(texts) == expected
    later = _word_tokens(path)
    with monkeypatch.context() as m:
        m.setattr(later, "_encode", None)
        assert later.ids(texts[::-1]) == expected[::-1]
    # Words that make room for others are encoded again.
    monkeypatch.setattr("incidentlake.llm.packing._CACHED_CHARACTERS", 30)
    assert [later.ids([t])[0] for t in texts * 2] == expected * 2 and later.held <= 30


def test_scores_do_not_depend_on_blocks(docs, monkeypatch):
    whole = {r.doc_id: r.log_score for r in lm_scores(docs).collect()}
    monkeypatch.setattr("incidentlake.llm.lm_score.BLOCK_CHARACTERS", 5000)
    assert {r.doc_id: r.log_score for r in lm_scores(docs).collect()} == pytest.approx(whole)


def test_local_search_keeps_items_and_capacity():
    sizes = np.random.default_rng(4).integers(1, 700, 3000)
    bins = best_fit(sizes, 1000)
    fewer = empty_bins(bins, sizes, 1000)
    assert sorted(i for b in fewer for i in b) == list(range(3000))
    assert max(sizes[b].sum() for b in fewer) <= 1000 and len(fewer) <= len(bins)


def test_local_search_exchanges_between_underfull_bins():
    # Best fit puts equal sizes together: 3 bins of 410s and 4 of 307s, none of them full.
    sizes = np.array([410] * 6 + [307] * 12)
    bins = best_fit(sizes, 1024)
    fewer = empty_bins(bins, sizes, 1024)
    assert len(bins) == 7 and len(fewer) == 6
    assert sorted(i for b in fewer for i in b) == list(range(18)) and {int(sizes[b].sum()) for b in fewer} == {1024}
    # The bins of the three large items cannot be emptied; the others still improve.
    mixed = np.concatenate([sizes, [1000, 600, 600]])
    assert len(empty_bins(best_fit(mixed, 1024), mixed, 1024)) == 9


def test_toxicity_on_unseen_text():
    # Made-up insults stand for toxic words.
    rng = random.Random(6)

    def text(toxic):
        words = sentence(rng, 80).split()
        for _ in range(4 if toxic else 0):
            words[rng.randrange(80)] = rng.choice(["grobnik", "fluzzard", "snarkbag"]) + rng.choice(["", "s", "ish"])
        return " ".join(words)

    import pyarrow as pa

    model = train([text(True) for _ in range(60)], [text(False) for _ in range(200)])
    (scores,) = model.scores([pa.array([text(i % 2 == 0) for i in range(100)] + [None, ""])])
    right = [(s.as_py() >= 0.3) == (i % 2 == 0 and i < 100) for i, s in enumerate(scores)]
    assert sum(right) >= 97
    (none,) = train([], []).scores([pa.array(["a"])])
    assert none[0].as_py() < 0.01


def test_all_ordinary_words_that_resemble_toxic_ones_are_known():
    # A made-up insult, and harmless words that begin like it.
    rng = random.Random(7)
    alike = [f"grobni{i:04d}" for i in range(9000)]
    ordinary = [f"{sentence(rng, 20)} {word}" for word in alike]
    toxic = [" ".join(f"grobni{rng.choice('kxz')}{rng.choice('aeiou')}" for _ in range(50)) for _ in range(40)]
    known, _ = dictionaries(toxic, ordinary)
    assert set(alike) <= set(known.decode().split())


def test_page_frames_are_left_out():
    long = "word " * 40
    page = f"""<body><header><h1>Site</h1></header><div class="cookie-notice">{long}</div><article><h1>A &amp; B</h1><script>"</p>"</script>
    <p>{long}<p>Short.</p><div id="comments">{long}</div></article><footer>{long}"""
    assert main_text(page, trained_tree()) == "\n\n".join(["A & B", long.strip(), "Short."])
    assert main_text(None, trained_tree()) == ""


@pytest.mark.parametrize(
    "frame",
    [
        "<aside><table>" + "<tr><td>cell<td>cell" * 30 + "</table></aside>",
        "<nav><ul>" + "<li><p>item" * 30 + "</ul></nav>",
        "<aside><dl>" + "<dt>term<dd><p>meaning" * 40 + "</dl></aside>",
        "<aside>" + "<div>" * 90 + "deep</aside>",
    ],
)
def test_frames_end_after_elements_without_end_tags(frame):
    long = ("word " * 40).strip()
    page = f"<body>{frame}<article><h1>Title</h1><p>{long}</article>"
    assert main_text(page, trained_tree()) == f"Title\n\n{long}"


@pytest.mark.parametrize("start", ["<body>", "", "<body class=page>"])
def test_a_head_without_end_tag_ends_at_the_page_text(start):
    long = ("word " * 40).strip()
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>\n{start}<article><p>{long}</article>"
    assert main_text(page, trained_tree()) == long


@pytest.mark.parametrize(
    "wrapped",
    [
        '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar"><p>{}</div></div>',
        '<div class="site no-sidebar"><main>{}</main><div class="widget">{}</div></div>',
        '<main><div class="content-sidebar-wrap"><div>{}</div><div class="sidebar">{}</div></div></main>',
        '<div class="site no-sidebar"><div class="content-sidebar-wrap"><div class="sidebar">{1}</div><div>{0}</div></div></div>',
        '<article>{}</article><div id="comments"><article class="comment"><p>{}</article></div>',
        '<div>{}</div><div class="related"><article><p>{}</article></div>',
    ],
)
def test_wrappers_named_after_a_frame_keep_the_main_text(wrapped):
    paragraphs = [" ".join([w] * 60) for w in ("one", "two", "three")]
    page = "<body>" + wrapped.format("<h1>The title</h1><p>" + "<p>".join(paragraphs), "aside " * 50)
    assert main_text(page, trained_tree()) == "\n\n".join(["The title", *paragraphs])


def test_unlinked_lines_around_the_main_text_are_left_out():
    # The names, comment and notice are made up.
    paragraphs = [" ".join([w] * 60) for w in ("one", "two", "three")]
    after = ['<a href="/more">' + "another story " * 12 + "</a>", "Anna K.", "I agree with this " * 7, "Reply", "Copyright Example Ltd. All rights reserved."]
    page = "<body><div><h1>The long title</h1><p>" + "<p>".join(paragraphs) + "</div>" + "".join(f"<div>{t}</div>" for t in after)
    assert main_text(page, trained_tree()) == "\n\n".join(["The long title", *paragraphs])


_LONG = " ".join(f"w{i}" for i in range(45)) + "."


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        # Names inside an article that tell a topic.
        ('<article><h1>T</h1><p>{0}</p><h2 id="related-work">Related work</h2><p>{0}</p></article>', ["T", _LONG, "Related work", _LONG]),
        ('<article><h1>T</h1><section id="search-algorithms"><h2>Search</h2><p>{0}</p><p>Short.</p></section></article>', ["T", "Search", _LONG, "Short."]),
        ('<article><h1>T</h1><section id="discussion"><h2>Discussion</h2><p>{0}</p></section></article>', ["T", "Discussion", _LONG]),
        ('<main><h1>T</h1><p>{0}</p><p class="social-history">{0}</p></main>', ["T", _LONG, _LONG]),
        # Short blocks that belong to a text without an article element.
        (
            '<div class="nav"><a href=/>Home</a> <a href=/b>B</a></div><div><h1>T</h1><p>{0}</p><ul><li>One thing<li>Another</ul><p>{0}</p><p>End.</p></div>',
            ["T", _LONG, "One thing", "Another", _LONG, "End."],
        ),
        ("<div><h1>T</h1><p>Yes.</p><p>No, why?</p><p>{0}</p><p>Oh.</p><p>Really?</p></div>", ["T", "Yes.", "No, why?", _LONG, "Oh.", "Really?"]),
        ("<div><h1>T</h1><p>{0}</p><p>{0}</p><p>© 2020 Example Ltd</p></div>", ["T", _LONG, _LONG]),
        # Reader comments and adverts, in and beside an article.
        ('<article><h1>T</h1><p>{0}</p></article><div class="discussion"><p>{0}</p><p>Short.</p></div>', ["T", _LONG]),
        ('<article><h1>T</h1><p>{0}</p><div class="thread"><p>{0}</p><p>Short.</p></div></article>', ["T", _LONG]),
        ('<article><h1>T</h1><p>{0}</p><section id="comments"><p>{0}</p></section></article>', ["T", _LONG]),
        ('<article><h1>T</h1><p class="ad">Buy now.</p><div class="related-posts"><p>Another post</p></div><p>{0}</p></article>', ["T", _LONG]),
    ],
)
def test_main_text_of_small_pages(page, expected):
    assert main_text("<body>" + page.format(_LONG), trained_tree()).split("\n\n") == expected


def test_pages_keep_other_columns_and_odd_rows_give_empty_texts(spark):
    pages = [(1, None, "old"), (2, "", "old"), (3, "<p>", None), (4, f"<article><p>{_LONG} &amp; more</article>", "old")]
    table = spark.createDataFrame(pages, "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(table).collect()}
    whole = f"{_LONG} & more"
    assert found == {1: ("", 0), 2: ("", 0), 3: ("", 0), 4: (whole, len(whole))}
    assert extract_pages(table.limit(0)).count() == 0


def test_mix_keeps_columns_named_like_its_own(docs):
    names = ["size", "Target", "copy", "end", "plan_source", "mix_plan", "taken", "place.spot"]
    own = docs.select("doc_id", "text", "source", *[F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n) for n in names])
    mix = mixed(own)
    assert mix.columns == own.columns
    copies = Counter(tuple(r) for r in mix.collect())
    taken = {r.doc_id: r.copies for r in mix_plan(docs).collect() if r.copies}
    assert {row[0]: n for row, n in copies.items()} == taken
    assert all(list(row[3:]) == [f"{n} {row[0]}" for n in names] for row in copies)
    assert mix_plan(own).columns == ["doc_id", "text", "source", "copy", "end", "plan_source", "mix_plan", "place.spot", "size", "source_size", "target", "copies", "taken"]


def test_mix_leaves_texts_in_place(docs):
    plan = mixed(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
