"""Page text, quality judgement, surrogates and preference examples on small made-up rows."""

import re
import time

from pyspark.sql import functions as F

from sectorwatch.llm.page_text import Wrapper, common, extracted, grouped, main_text, next_equal
from sectorwatch.llm.preferences import preference_examples
from sectorwatch.llm.site_quality import judged
from sectorwatch.llm.surrogates import FIRST_NAMES, pseudonymised

PAGE = ("<html><head><title>t</title><script>var x='</p>'</script></head><body><header><a href=/>Home</a></header>{extra}"
        "<div id=content><h1>Title {n}</h1><p>One &amp; two<br>three <b>b</b>old<p>Last {n}</div>"
        "<div class='comments'><p>reader {n}</p></div><form>send</form><div>Our notice</div><footer>end</footer></body></html>")


def test_wrapper_drops_what_pages_of_a_host_share(spark):
    rows = [(n, "http://a.example/x", PAGE.format(n=n, extra="<div class=ad>buy</div>" if n % 2 else "")) for n in range(8)]
    rows += [(20, None, None), (21, "http://b.example", ""), (22, "no host", "<article>x<nav>m</nav><p> y\n z </article><p>w")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for n in range(8):
        text = f"Title {n}\nOne & two three bold\nLast {n}"
        assert found[n] == (text, len(text))
    assert found[20] == found[21] == ("", 0) and found[22] == ("x\ny z", 5)


def test_copies_of_a_page_do_not_make_its_text_template(spark):
    """Made-up pages: a host of copies, and one whose pages share a notice beside copies of one of them."""
    rows = [(n, "http://copies.example/", "<div><h1>Same</h1><p>story</p></div>") for n in range(9)]
    rows += [(10 + n, "http://mixed.example/", f"<p>Story {min(n, 6)}</p><div>Notice</div>") for n in range(30)]
    rows += [(50, "http://mixed.example/", "<div>Notice</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = {r["page_id"]: r["text"] for r in extracted(pages).collect()}
    assert found == {n: "Same\nstory" for n in range(9)} | {10 + n: f"Story {min(n, 6)}" for n in range(30)} | {50: "Notice"}


def test_wrapper_is_an_expression_without_alternatives():
    assert grouped(["a", "b", "a", "b", "c"]) == [(("a", "b"), True), (("c",), False)]
    wrapper = Wrapper()
    wrapper.learn("<h1>t</h1><p>a</p><p>b</p>")
    wrapper.learn("<h1>t</h1><div>x</div><p>a</p>")
    assert wrapper.expression() == "(h1) (div)? (p)+"


def test_layout_around_the_article_is_no_template():
    """Made-up pages."""
    story, menu = "<h1>Title</h1><p>A long enough story</p>", "<nav>menu</nav><div class=sidebar>side</div>"
    readers = "<div id=comments><article>A reader who writes much more than the story has to say</article></div>"
    for outer in ("div class='has-sidebar'", "div class='no-comments'", "div class='elementor-widget'", "form", "div class='comments-open'"):
        end = f"</{outer.split()[0]}>"
        for inner in ("article", "main", "div"):
            page = f"<body><{outer}>{menu}<{inner}>{story}</{inner}>{readers}{end}<footer>end</footer></body>"
            assert main_text(page, Wrapper()) == "Title\nA long enough story", (outer, inner)
    assert main_text(f"<div>{story}</div>{readers}<div class=related-posts>more</div>", Wrapper()) == "Title\nA long enough story"
    assert main_text(f"<article>{story}</article><div class=related-posts><article>more</article></div>", Wrapper()) == "Title\nA long enough story"


def test_marked_parts_of_an_article():
    """Made-up pages: adverts within a line, comments longer than the story, and paragraphs that only look like promotion."""
    line = "<article><p>One <span class='advert'>buy <b>now</b></span>two<a class='share' href=x>Share</a> three</p></article>"
    assert main_text(line, Wrapper()) == "One two three"
    comments = "<article><p>Story</p><section class='user-comments'><p>A reader who writes much more than the story</p></section></article>"
    assert main_text(comments, Wrapper()) == "Story"
    for name in ("promo-text", "share"):
        assert main_text(f"<article><p>A long enough story</p><div class='{name}'><p>More</p>Tell us</div></article>", Wrapper()) == "A long enough story\nMore"


def test_matched_slots_decide(spark):
    """Made-up pages of a small host: what both pages say in one slot is template, with and without an article."""
    pages = [f"<p>Story {n}, long enough</p><div>Notice</div>" for n in range(2)]
    pages += [f"<article><p>Story {n}</p><div class=promo><p>{text}</p></div></article>" for n, text in enumerate(["Join us", "Join us", "But this is told once"])]
    rows = [(n, f"http://h{n > 1}.example/", page) for n, page in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "Story 0, long enough", 1: "Story 1, long enough", 2: "Story 0", 3: "Story 1", 4: "Story 2\nBut this is told once"}
    assert main_text(pages[0], Wrapper()) == "Story 0, long enough\nNotice" and main_text(pages[2], Wrapper()) == "Story 0\nJoin us"


def test_blocks_fill_the_slots_of_the_expression():
    wrapper = Wrapper('[[["h1"], false, false], [["div"], false, true], [["p"], true, false], [["h2", "p"], true, true]]')
    blocks = [(path, "x") for path in ("h1", "p", "p", "h3", "h2", "p", "h2", "p")]
    assert wrapper.slots(blocks) == [0, 2, 2, -1, 3, 3, 3, 3]
    assert list(next_equal(list("abcab"), list("bxab"))) == [(1, 0), (3, 2), (4, 3)]


def test_long_pages_are_aligned_like_short_ones(spark):
    """Made-up pages: the second begins with the heading that the first one ends with, and both hold a notice."""
    rows = []
    for size in (3, 1200):
        body = list(range(size))
        assert common([*body, "notice"], ["notice", *body]) == [(k, k + 1) for k in body]
        names = ["".join("abcdefghij"[int(d)] for d in str(k)) for k in body]
        for n in range(2):
            parts = [f"<p class=x{name}>Story {n}</p>" for name in names] + ["<div>Notice</div>"]
            parts.insert(0 if n else len(parts), f"<h2>Heading {n}</h2>")
            rows.append((size + n, f"http://h{size}.example/", "".join(parts)))
    found = {r["page_id"]: r["text"].split("\n") for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for size in (3, 1200):
        assert found[size] == ["Story 0"] * size + ["Heading 0"] and found[size + 1] == ["Heading 1"] + ["Story 1"] * size


def test_broken_pages_take_linear_time():
    """A megabyte each of made-up broken markup."""
    start = time.monotonic()
    for part in ("<a ", "<a t='", "<b>x", "<div>x", "</i>", "<b></i>", "<p>x<div>", "<!-- ", "<script>", "< "):
        wrapper = Wrapper()
        wrapper.learn(part * (1_000_000 // len(part)))
        main_text(part * (1_000_000 // len(part)), wrapper)
    assert time.monotonic() - start < 120


def test_no_pages(spark):
    assert extracted(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_judgement_on_held_out_documents(spark, rng):
    """Made-up texts: faulty ones hold signs or one of a few insults."""
    def text(kind):
        words = [f"w{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(60)]
        return " ".join(w + "###" for w in words) if kind == 0 else " ".join(words + ["nastyword", "meanword"] * (kind == 1))

    kinds = [n % 4 for n in range(1200)]
    rows = [(n, text(k), "en", f"site{n % 5}") for n, k in enumerate(kinds)] + [(5000, None, None, None), (5001, "", "en", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(n, int(k != 0), int(k == 1)) for n, k in enumerate(kinds[:800])] + [(None, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["keep"] for r in judged(documents, labels, ["doc_id"]).collect()}
    assert len(kept) == len(rows)
    assert sum(kept[n] == (kinds[n] > 1) for n in range(800, 1200)) >= 0.97 * 400
    assert all(r["keep"] for r in judged(documents, labels.limit(0), ["doc_id"]).collect())


def test_surrogates_keep_type_distinctness_and_reference(documents):
    """All personal data here is made up."""
    text = ('Mr. Smith (ann.b@site.example) and John Smith, +1 (555) 010-2233, 10.1.2.3, 4111111111111111, password=hunter22, '
            'Иван Петров. ann.b@site.example again, 4111 1111 1111 1112.')
    plain = "Nothing here, The End 12-3 of 2020."
    rows = {r["doc_id"]: r for r in pseudonymised(documents([(1, text), (2, plain), (3, None), (4, ""), (5, "see 10.1.2.3")]), "key").collect()}
    new = rows[1]["text"]
    assert rows[1]["n_entities"] == 10
    assert not re.search(r"Smith|John|ann\.b|010-2233|10\.1\.2\.3|1111|hunter22|Иван|Петров", new)
    names = re.match(r"Mr\. (\w+) \((\w+@\w+\.example\.com)\) and (\w+) (\w+), \+1 \(\d{3}\) \d{3}-\d{4}, (\d+\.\d+\.\d+\.\d+), 4\d{15}, password=\w{8}, [А-я]+ [А-я]+\. (\S+) again, 4\d{3}( \d{4}){3}\.$", new)
    assert names and names[1] == names[4] and names[2] == names[6]
    assert rows[5]["text"] == f"see {names[5]}"
    assert [(rows[i]["text"], rows[i]["n_entities"]) for i in (2, 3, 4)] == [(plain, 0), (None, 0), ("", 0)]


def test_long_secrets_and_addresses_are_replaced_to_their_end(documents):
    """Made-up secrets and addresses."""
    secret, address = "Zq7.Xw-" * 285 + "ZqXwZ", "long.name" * 20 + "@" + "part." * 12 + "example"
    for size in (6, 512, 513, 2000, 200_000):
        value = (secret * 101)[:size - 1] + "Z"
        found = pseudonymised(documents([(1, f"token={value}, then {address}.")]), "key").first()
        assert found["n_entities"] == 2
        assert re.fullmatch(rf"token=[0-9a-f]{{{size}}}, then [a-p]+@[a-p]+\.example\.com\.", found["text"])


def test_many_persons_in_one_text_stay_distinct(documents):
    """Made-up names, far more than attempts without a clash would allow."""
    letters = "abcdefghijklmnop"
    names = [f"Mr. Kor{a}{b}{c}" for a in letters for b in letters for c in letters]
    found = pseudonymised(documents([(1, "; ".join(names + names[:9]))]), "key").first()
    new = found["text"].split("; ")
    assert found["n_entities"] == len(names) + 9 and new[len(names):] == new[:9]
    assert len(set(new)) == len(names) and not set(new) & set(names)
    assert found["replaced"] == "r"


def test_persons_with_listed_first_names_stay_distinct(documents):
    """Every listed name under a title, so that no listed name is free."""
    names = [f"{title} {name}" for (script, gender), listed in FIRST_NAMES.items() for name in listed.split() for title in ("Mr.", "Frau")]
    found = pseudonymised(documents([(1, "; ".join(names + names[:9]))]), "key").first()
    new = found["text"].split("; ")
    assert found["n_entities"] == len(names) + 9 and new[len(names):] == new[:9]
    assert len(set(new)) == len(names) and not set(new) & set(names)
    assert [n.split()[0] for n in new[:len(names)]] == [n.split()[0] for n in names]


def test_short_mentions_follow_the_full_name(documents):
    """Made-up persons; institutions named after persons stay."""
    text = "John Smith arrived. Smith said so. Smithson saw John left, near Smith Street."
    new = pseudonymised(documents([(1, text)]), "key").first()
    first, last = new["text"].split()[:2]
    assert new["text"] == f"{first} {last} arrived. {last} said so. Smithson saw {first} left, near Smith Street."
    assert new["n_entities"] == 1 and first != "John" and last != "Smith"
    things = "The Robert Koch Institute, George Washington Bridge stay. New York said; std::vector at 12:30:45, AB12 3456 7890 1234 5678."
    assert pseudonymised(documents([(1, things)]), "key").first()["text"] == things


def valid_account(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def test_international_forms(documents):
    """Made-up persons, documentation numbers and sample accounts."""
    cases = {"Priya Sharma came": r"[A-Z][a-z]+ [A-Z][a-z]+ came", "Dr. Alice Walker came": r"Dr\. [A-Z][a-z]+ [A-Z][a-z]+ came",
             "my name is Tunde Bakare.": r"my name is [A-Z][a-z]+ [A-Z][a-z]+\.", "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}", "+442079460958": r"\+44\d{10}",
             "2001:db8::8a2e:370:7334": r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]{3}:[0-9a-f]{4}",
             "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", "GB82WEST12345698765432": r"GB\d\d[A-Z]{4}\d{14}"}
    found = pseudonymised(documents(list(enumerate(cases))), "key").collect()
    for row, (text, form) in zip(sorted(found, key=lambda r: r["doc_id"]), cases.items()):
        assert row["text"] != text and re.fullmatch(form, row["text"]) and row["n_entities"] == 1, row["text"]
        assert text[:2] not in ("DE", "GB") or valid_account(row["text"])


def test_first_names_follow_no_fixed_step(documents):
    """Each listed name becomes another, no two the same, and not by one distance in the list."""
    names = FIRST_NAMES["latin", "f"].split()
    found = pseudonymised(documents([(n, f"{name} Kowalska") for n, name in enumerate(names)]), "key").collect()
    new = [r["text"].split()[0] for r in sorted(found, key=lambda r: r["doc_id"])]
    assert sorted(new) == sorted(names)
    assert len({(names.index(b) - names.index(a)) % len(names) for a, b in zip(names, new)} - {0}) > 5 and all(a != b for a, b in zip(names, new))


def test_preference_examples_share_one_prompt(spark):
    """Made-up chat turns."""
    rows = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")]
    rows += [(1, "chosen", 1, "assistant", "good <|end|>"), (1, "rejected", 1, "assistant", "bad"), (1, "rejected", 2, "user", None)]
    rows += [(2, "chosen", 0, "user", "only"), (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    found = {r["pair_id"]: r for r in preference_examples(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert set(found) == {1, 2}
    assert found[1]["prompt"] == "<|user|>\nhi<|end|>\n" and found[1]["n_shared"] == 1
    assert [tuple(s) for s in found[1]["chosen"]] == [("<|assistant|>\n", False), ("good < |end|><|end|>\n", True)]
    assert [s["trained"] for s in found[1]["rejected"]] == [False, True, False, False]
    assert found[2]["prompt"] == "" and found[2]["rejected"] == []


def test_equal_conversations_have_empty_completions(spark):
    """Made-up chat turns; the table may also be empty."""
    rows = [(1, s, n, r, t) for s in ("chosen", "rejected") for n, (r, t) in enumerate([("user", "hi"), ("assistant", None)])]
    turns = spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")
    found, = preference_examples(turns).collect()
    assert (found["n_shared"], found["chosen"], found["rejected"]) == (2, [], [])
    assert found["prompt"] == "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n"
    assert preference_examples(turns.limit(0)).count() == 0


def test_one_very_long_labelled_text(spark):
    """Its source and names clash with columns that judging adds; the table may also be empty."""
    documents = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("repeat('long ', 8000000)").alias("text"), F.lit("en").alias("lang"),
                                      F.lit("a").alias("source"), F.lit("s").alias("site"), F.lit(7).alias("_section"))
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    found = judged(documents, labels, ["doc_id", "site", "_section"]).collect()
    assert [(r["doc_id"], r["site"], r["_section"], r["keep"]) for r in found] == [(0, "s", 7, True)]
    assert judged(documents.limit(0), labels, ["doc_id"]).count() == 0
