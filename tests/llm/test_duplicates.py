"""Near-duplicate documents and lines against exact all-pairs comparison."""

from collections import Counter, defaultdict

from outletlens.llm import line_dedup, near_duplicates
from outletlens.session import Workspace


def exact_groups(sets):
    """Index of the group of each set, by comparing all pairs that share an element."""
    parent, holders = list(range(len(sets))), defaultdict(list)

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, own in enumerate(sets):
        common = Counter(b for item in own for b in holders[item])
        for b, n in common.items():
            if 100 * n >= 75 * (len(own) + len(sets[b]) - n):
                parent[find(a)] = find(b)
        for item in own:
            holders[item].append(a)
    return [find(a) for a in range(len(sets))]


def shingles(words):
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_document_groups_match_all_pairs(spark, root, table, plain):
    rows = table("documents", "doc_id", "text")
    sets = [shingles(plain.tokens(text)) for _, text in rows]
    groups = exact_groups(sets)
    smallest = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            smallest[group] = min(doc_id, smallest.get(group, doc_id))
    want = [(i, len(s), smallest.get(g), i == smallest.get(g)) for (i, _), s, g in zip(rows, sets, groups)]
    got = [tuple(r) for r in near_duplicates.document_duplicates(spark, root).collect()]
    assert Counter(got) == Counter(want) and len(smallest) < len(rows)


def test_documents_without_words_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, " \n", 0), (5, "a b", 0), (4, "A  b", 0), (None, "a b", 0),
                                  (6, "word " * 300_000, 0)], "doc_id long, text string, node int")
    got = {(r.doc_id, r.component_id) for r in near_duplicates.duplicate_groups(docs).collect()}
    assert got == {(1, 1), (2, 2), (3, 3), (5, 4), (4, 4), (None, 4), (6, 6)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 6}
    assert near_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(1, "a text in two shards", "x"), (1, "a text in two shards", "x"), (2, "A text in two  shards", "x"),
            (5, "one two three", "x"), (5, "One two three", "x"), (None, "no id here", "x"), (None, "No id here", "x"),
            (7, "alone", "x"), (8, None, "x"), (8, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, (r.text or "").lower()) for r in kept.collect()) == Counter(
        [(1, "a text in two shards"), (5, "one two three"), (None, "no id here"), (7, "alone"), (8, "")])


def line_shingles(line):
    return {line[k:k + 5] for k in range(max(1, len(line) - 4))}


def test_line_shingles_start_at_every_character(spark):
    # made-up lines in several scripts, with digits, long words and wide characters
    lines = ["a line of plain words, repeated words", "été à la plage: 12 €", "これは長い行の例です。", "строка на другом языке",
             "x" * 50, "  1234567890--==", "tab\tand\rreturn “quoted”", "🙂🙂 ok 🙂"]
    df = spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    sizes = df.select("node", line_dedup._shingle_set(df.line).alias("items")).collect()
    assert {r.node: len(r["items"]) for r in sizes} == {k: len(line_shingles(line)) for k, line in enumerate(lines)}


def test_long_runs_of_letters_and_changed_words(spark):
    # made-up sequences that share their first 16 letters, and a sentence with another year at its end
    said = "the yearly report of the harbour office lists every ship that came in during the summer of "
    lines = ["ACGTACGGTTCAGCATTTGACCAGTACCGATA", "ACGTACGGTTCAGCATCCCGTGTGAAATCTCG", said + "1987", said + "2003"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_duplicate_lines(docs).collect()}
    assert got == {0: lines[0], 1: lines[1], 2: lines[2], 3: ""}


def test_one_line_of_each_group_stays(spark, root, table):
    rows = table("documents", "doc_id", "text")
    places = sorted((i is None, i or 0, at, line.strip(" ")) for i, text in rows
                    for at, line in enumerate((text or "").split("\n")) if line.strip(" "))
    lines = sorted({p[3] for p in places})
    sets = [line_shingles(line) for line in lines]
    group = dict(zip(lines, exact_groups(sets)))
    first, dropped = {}, defaultdict(set)
    for unnamed, doc_id, at, line in places:
        if first.setdefault(group[line], (unnamed, doc_id, at)) != (unnamed, doc_id, at):
            dropped[unnamed, doc_id].add(at)
    want = [(i, text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in dropped[i is None, i or 0]))
            for i, text in rows]
    assert Counter((r.doc_id, r.text) for r in line_dedup.document_lines(spark, root).collect()) == Counter(want)


def test_lines_of_odd_documents(spark):
    docs = spark.createDataFrame([(2, "a repeated line of text\nown words here", "x"), (1, "a repeated line of text", "y"),
                                  (3, None, "z"), (4, "", "z"), (5, "short\nshort\n\n\n}", "z"), (6, "}", "z"), (6, "}", "z")], "doc_id long, text string, dropped string")
    got = {r.doc_id: (r.text, r.dropped, r.dropped_lines) for r in line_dedup.drop_duplicate_lines(docs).collect()}
    assert got == {2: ("own words here", "x", 1), 1: ("a repeated line of text", "y", 0), 3: (None, "z", 0), 4: ("", "z", 0),
                   5: ("short\n\n\n}", "z", 1), 6: ("", "z", 1)}
    assert line_dedup.drop_duplicate_lines(docs.limit(0)).count() == 0


def test_unlike_lines_that_meet_by_chance_are_left_out(spark):
    # made-up signatures: 1 and 2 agree in one band only, 3 and 4 in all values
    width = len(line_dedup.SIGNATURE)
    shared = line_dedup.BANDS[0]
    rows = [(1, *range(width)), (2, *[k if k in shared else k + 1 for k in range(width)]), (3, *[9] * width), (4, *[9] * width)]
    signatures = spark.createDataFrame(rows, ", ".join(["node long", *[f"{v} int" for v in line_dedup.SIGNATURE]]))
    found = line_dedup._shared_buckets(signatures, Workspace(spark, "test-buckets"))
    assert {r.node: r["count"] for r in found.groupBy("node").count().collect()} == {3: 25, 4: 25}


def test_lines_that_agree_in_a_few_bits_are_unlike(spark):
    # made-up signatures: outside one shared band, all values differ, though not in their lowest three bits
    width = len(line_dedup.SIGNATURE)
    shared = line_dedup.BANDS[0]
    rows = [(1, *range(width)), (2, *[k if k in shared else k + 8 for k in range(width)])]
    signatures = spark.createDataFrame(rows, ", ".join(["node long", *[f"{v} int" for v in line_dedup.SIGNATURE]]))
    assert line_dedup._shared_buckets(signatures, Workspace(spark, "test-buckets")).isEmpty()
