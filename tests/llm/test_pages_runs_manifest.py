"""Page texts, periodic runs and the dataset manifest, on rows made up for the tests."""

import random
from hashlib import sha256

import numpy as np
import pytest

from shelfwise.llm import manifest, page_text, periodic_runs

# A made-up page with menus, adverts, notices, a form and reader comments around and within the article.
PAGE = """<!doctype html><html><head><title>T &amp; t</title><script>if (a<b) "</p>"</script></head>
<body class="has-sidebar"><header><a href="/">Home</a> Name and slogan</header>
<div class="top-menu"><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></div><div class="cookie-notice">We use some</div>
{start}<h1>Big   news&nbsp;&mdash; today</h1><!-- <p>not shown</p> --><p>First <i>para</i>graph of te<b>x</b>t, with
a <a href="q?a>b">link</a>.<br>More.<aside>{aside}</aside><ul><li>item one<li>item two</ul><p>Last &lt;one&gt; &#233;.
<form><input name=q>Search it</form>{end}<section id="comments"><p>I liked it very much, so many words of praise.</p></section>
<div><a href=1>About us</a> <a href=2>terms of use</a></div><footer>&copy; me</footer>"""
TEXT = "Big news — today\nFirst paragraph of text, with a link. More.\nitem one\nitem two\nLast <one> é."


def test_page_texts(spark):
    aside = "Something else entirely. " * 50
    pages = [PAGE.format(start="<article>", end="</article>", aside=aside), PAGE.format(start="<div>", end="</div>", aside=aside),
             None, "", "no markup", "<nav>menu only</nav>", "<p>&lt;" + "long text " * 100_000, "<p>unclosed <a href='x"]
    df = spark.createDataFrame([(i, None if i == 4 else "u", p, "x") for i, p in enumerate(pages)] + [(0, "u", pages[0], "x")],
                               "page_id long, url string, html string, text string")
    rows = page_text.page_texts(df).collect()
    assert len(rows) == len(pages) + 1
    found = {r.page_id: r.text for r in rows}
    assert found[0] == found[1] == TEXT
    assert [found[i] for i in (2, 3, 4, 5)] == ["", "", "no markup", ""]
    assert found[6] == ("<" + "long text " * 100_000).strip()
    assert page_text.page_texts(df.limit(0)).collect() == []


def test_best_stretch():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-2, -1, 0, 1, 2]) for _ in range(rng.randrange(12))]
        low, high = page_text.best_stretch(scores)
        sums = [sum(scores[a:b]) for a in range(len(scores)) for b in range(a, len(scores) + 1)]
        assert sum(scores[low:high]) == max([0, *sums])


def all_runs(words, shortest, repeats):
    """Every run, by comparing all pairs of places."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(shortest, repeats * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng, n):
    """Random words with a few stretches that repeat."""
    words = rng.choices(range(rng.choice([1, 2, 4, 50])), k=n)
    for _ in range(3 if n > 5 else 0):
        start, period = rng.randrange(n), rng.randint(1, 1 + n // 4)
        for i in range(start, rng.randint(start, n)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs():
    rng = random.Random(5)
    for case in range(400):
        words = made_up_words(rng, rng.randint(0, 900 if case % 10 == 0 else 150))
        shortest, repeats = rng.choice([(24, 3), (24, 3), (10, 2), (1, 2), (6, 3)])
        assert periodic_runs.runs(np.array(words, dtype=np.uint64), shortest, repeats) == all_runs(words, shortest, repeats)


def test_runs_of_a_long_text():
    words = np.arange(30_000, dtype=np.uint64)
    words[7_000:29_000] = np.resize(words[7_000:12_000], 22_000)
    words[100:200] = 1
    assert periodic_runs.runs(words) == [(100, 100, 1), (7_000, 22_000, 5_000)]


def test_periodic_runs(spark):
    texts = {1: "a b c " * 9 + "end", 2: None, 3: "", 4: " \n", 5: "é  ü\tx", 6: "k " * 24 + "l m " * 15, 7: "spam " * 70_000}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(5, texts[5], 1)], "doc_id long, text string, periods int")
    rows = periodic_runs.periodic_runs(df).collect()
    assert len(rows) == 8
    found = {r.doc_id: r for r in rows}
    assert found[1][1:] == ([0], [27], [3], 0, "a b c end")
    assert all(found[i][1:] == ([], [], [], None, "") for i in (2, 3, 4)) and found[5].text == "é ü x"
    assert found[6][1:] == ([0, 24], [24, 30], [1, 2], 0, "k l m")
    assert found[7][1:] == ([0], [70_000], [1], 0, "spam")
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    digests = {r.doc_id: tuple(r)[1:] for r in periodic_runs.periodic_run_digests(df).collect()}
    assert digests[2] == (0, None, None, None, None, empty, empty)
    assert digests[1][:5] == (1, 0, 27, 3, 9000) and digests[1][5] == sha256(b"0,27,3\n").hexdigest()
    assert periodic_runs.periodic_run_digests(df.limit(0)).collect() == []


def join_up(values):
    """The last digest, and for each value the digests on its left and right, level by level."""
    steps, members = [[] for _ in values], [[i] for i in range(len(values))]
    while len(values) > 1:
        runs = [values[a:a + 16] for a in range(0, len(values), 16)]
        for i, below in enumerate(members):
            for m in below:
                steps[m].append((runs[i // 16][:i % 16], runs[i // 16][i % 16 + 1:]))
        members = [sum(members[a:a + 16], []) for a in range(0, len(members), 16)]
        values = [sha256("".join(r).encode()).hexdigest() for r in runs]
    return values[0], steps


@pytest.fixture(scope="module")
def rows():
    """Made-up rows in groups of very different sizes, with nulls and repeats."""
    sizes = {None: 1, "": 16, "b": 17, "é": 300, "hot": 4200}
    found = [(i, s, None if i % 7 == 0 else "t" * (i % 5) + "ö") for s, n in sizes.items() for i in range(n)]
    return found + [(3, "b", "twice"), (3, "b", "twice"), (None, "b", "no id")]


def test_manifest(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, value int").repartition(5)
    made = manifest.manifest(df, ("doc_id", "source", "text"))

    def leaf(row):
        return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row).encode()).hexdigest()

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: join_up([v for *_, v in sorted(groups[s])]) for s in names}
    root, above = join_up([tops[s][0] for s in names])
    expected = sorted((str(s), v, tops[s][0], "".join(d for a, b in own + upper for d in a + b))
                      for s, upper in zip(names, above) for (*_, v), own in zip(sorted(groups[s]), tops[s][1]))
    assert made.root == root
    got = made.witnesses().collect()
    assert sorted((str(r.grp), r.leaf, r.subroot, r.witness.replace(",", "")) for r in got) == expected
    assert all(manifest.folded(r.leaf, r.witness.split(",")) == root for r in got)


def test_check_against_a_manifest(spark, rows):
    schema = "doc_id long, source string, text string"
    made = manifest.manifest(spark.createDataFrame(rows, schema), ("doc_id", "source", "text"))
    changed = [(i, s, "other") if (i, s) == (5, "hot") else (i, s, t) for i, s, t in rows if (i, s) != (6, "é")] + [(9999, "new", "x")]
    wrong = made.checked(spark.createDataFrame(changed, schema)).where("not verified").collect()
    assert {(r.grp, r.id, r.leaf is None, r.folded_root is None) for r in wrong} == {
        ("hot", 5, False, False), ("é", 6, False, True), ("new", 9999, True, True)}


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(1, "s", "t")], "doc_id long, source string, text string")
    made = manifest.manifest(one, ("text",))
    row = made.checked(one).first()
    assert made.root == row.leaf == row.subroot == row.folded_root == sha256(b"1:t").hexdigest()
    assert row.proof_sha256 == sha256(b"").hexdigest() and row.verified
    none = manifest.manifest(one.limit(0), ("text",))
    assert none.root is None and none.checked(one.limit(0)).collect() == []
