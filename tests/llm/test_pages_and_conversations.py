"""Page text, conversation repair and the prefix trie against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from shelfcast.llm import conversation_repair, conversation_trie, page_text
from shelfcast.llm.order import joined_sha256

TURNS = "conv_id long, turn long, role string, text string, cost long, place string"


def _texts(spark, pages: list[tuple], **options) -> dict:
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text string, path string").repartition(3)
    return {r.page_id: r.text for r in page_text.main_text(rows, **options).collect()}


def test_marked_article_without_its_surroundings(spark):
    page = (
        "<!doctype html><html><head><title>T</title><style>p{}</style><script>var a='</p><p>x';</script></head><body class='no-sidebar'>"
        "<header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class='cookie-notice'>We use cookies</div><!-- <p>old</p> -->"
        "<article><header><h1>A &amp; B</h1></header><p>One<b>two</b>\n three&nbsp;&lt;4<p class=ad>Buy<p>Five<br>six</p>"
        "<form>Name <input></form><section id=comments><article><p>First!</article></section></article>"
        "<aside>More</aside><footer>&copy; us</footer></body></html>"
    )
    odd = [None, "", "   ", "plain text", "<p>unclosed <b>bold", "<article></article>", "<", "<div><nav>x</div>y", "<article>" + "<p>word" * 5000]
    pages = [(0, "http://a.net/x", page, "old", "p")] + [(i + 1, "http://b.net/y", html, None, None) for i, html in enumerate(odd)]
    found = _texts(spark, pages + [pages[0]])
    assert found[0] == "A & B Onetwo three <4 Five six"
    assert [found[i + 1] for i in range(7)] == ["", "", "", "plain text", "unclosed bold", "", "<"]
    assert found[8] == "y" and found[9] == " ".join(["word"] * 5000)
    assert _texts(spark, []) == {}


@pytest.mark.parametrize("block_pages", [1, 2, 256])
def test_template_is_what_the_nearest_page_has_too(spark, block_pages):
    body = lambda own: f"<div>Shop</div><p>{own}</p><div>Call us</div>"
    pages = [
        (1, "http://a.net/news/1", body("first"), None, None),
        (2, "http://A.net/news/2?x", body("second") + "<div>Only here</div>", None, None),
        (3, "http://a.net/zoo", "<div>Shop</div><p>third</p>", None, None),
        (4, "http://b.net/news/1", body("alone on its site"), None, None),
        (5, "http://c.net/1", body("a copy"), None, None),
        (6, "http://c.net/2", body("a copy"), None, None),
        (7, "http://d.net/1", f"<article>{body('kept')}</article>", None, None),
        (8, "http://d.net/2", body("last"), None, None),
    ]
    assert _texts(spark, pages, block_pages=block_pages) == {
        1: "first", 2: "second Only here", 3: "third", 4: "Shop alone on its site Call us", 5: "Shop a copy Call us",
        6: "Shop a copy Call us", 7: "Shop kept Call us", 8: "last",
    }


def test_common_lines_are_a_longest_common_subsequence(monkeypatch):
    draw = random.Random(4)
    for bits in (page_text.ALIGNMENT_BITS, 6):
        monkeypatch.setattr(page_text, "ALIGNMENT_BITS", bits)
        for _ in range(300):
            a, b = ([draw.randrange(4) for _ in range(draw.randrange(12))] for _ in range(2))
            best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, x in enumerate(a):
                for j, y in enumerate(b):
                    best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
            places = page_text.common_lines(a, b)
            rest = iter(b)
            assert len(places) == best[-1][-1] and places == sorted(set(places)) and all(a[i] in rest for i in places)


def _digest(role: str, text: str) -> str:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()


def _repaired(rows: list[tuple]) -> tuple:
    """The cheapest edits by a search over whole edit lists, any number of insertions included."""
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "" if end in ".!?" else "t")
        seen.add((role, text))
    allowed = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(waiting)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        steps = [(3, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] in ("", "t"):
                more = 3 if faults[i] else 0
                steps += [(more, "K", i + 1, role, text)] + [(3 + more, "R", i + 1, r, text) for r in ("user", "assistant")]
        for price, letter, to, role, text in steps:
            if (last, role[:1]) in allowed:
                heapq.heappush(waiting, (cost + price, audit + letter, to, allowed[last, role[:1]], (*out, (role, text, letter))))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit), list(out)


def test_repairs_match_a_search_over_all_edits(spark):
    # made-up turns, with faults on purpose
    draw = random.Random(8)
    rows = []
    for c in range(400):
        for t in range(draw.randrange(1, 9)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No!", "Why", "So? \n", " \t", "", None, f"Number {t}.", f"Number {t}.", f"word {t}"])
            rows.append((c, draw.choice([t, t, t, 2 * t, None]), role, text, 1, "clash"))
    rows += [(900, t, "user" if t % 2 == 0 else "assistant", f"{t}.", 1, None) for t in range(3000)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    plans = conversation_repair.plan_repairs(turns)
    planned = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    left = defaultdict(list)
    for r in conversation_repair.repaired_turns(turns, plans).collect():
        left[r.conv_id].append((r.position, (r.role, r.text, r.edit)))
    whole = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        whole[c].append((turn, role or "", text or ""))
    assert planned.pop(900) == (0, 0, 0, 0, 0, 0, "K" * 3000) and len(left[900]) == 3000
    assert set(planned) == set(range(400))
    for c, plan in planned.items():
        ordered = sorted(whole[c], key=lambda r: (r[0] is not None, r[0] or 0, _digest(*r[1:])))
        want, out = _repaired(ordered)
        assert plan == want
        assert sorted(left[c]) == list(enumerate(out))


def test_no_turns_need_no_repair(spark):
    nothing = spark.createDataFrame([], TURNS)
    plans = conversation_repair.plan_repairs(nothing)
    assert plans.count() == 0 and conversation_repair.repaired_turns(nothing, plans).count() == 0


def _trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[n] for n in below[node])
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(below[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.mark.parametrize("shard_size", [1, 3, 50, 4096])
def test_trie_matches_plain_prefixes_however_it_is_cut(spark, shard_size):
    draw = random.Random(6)
    conversations = {c: [(draw.choice(["user", ""]), draw.choice(["é", "b", ""])) for _ in range(draw.randrange(6))] for c in range(120)}
    conversations |= {c: [("user", "é")] * 3 for c in range(200, 260)} | {300: [("user", str(t)) for t in range(200)]}
    rows = [(c, t or None, role or None, text or None, 1, "clash") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1, None)], TURNS).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids, shard_size).collect()]
    assert len(found) == len(set(found)) and set(found) == _trie(conversations)


def test_trie_of_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_digest_of_joined_parts(spark):
    rows = spark.createDataFrame([(k, i, f"{k}é{i}") for k in range(5) for i in range(50 * k + 1)], "key long, i long, part string").repartition(7)
    found = {r.key: r.sha256 for r in joined_sha256(rows, "key", "i", "part", ", ").collect()}
    assert found == {k: hashlib.sha256(", ".join(f"{k}é{i}" for i in range(50 * k + 1)).encode()).hexdigest() for k in range(5)}
