import random
from collections import defaultdict

from pyspark.sql.functions import col

from roadlake.llm.page_labels import label_pages
from roadlake.llm.queries import url_verdicts
from roadlake.llm.url_templates import learn_templates, normalize_path
from roadlake.llm.urls import ALLOW, UrlRule, classify_urls
from roadlake.sources.inputs import create_small_df
from tests.llm.corpus import (
    documents,
    in_order,
    make_document_rows,
    make_edge_case_rows,
)

EXPECTED_URL_VERDICTS = {
    "https://A.Example.COM/en/1?x=/y": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://www.example.com/en/#top": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "://net/es/": ("net", "/es/", "net/es/", "block"),
    "ftp://É.net/fr/a\nb://c": ("É.net", "/fr/a\nb://c", "net/fr/", "block"),
    "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "a.net/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def is_distinct_branch(branch_labels, sibling_labels):
    """Return whether a branch stays unmerged, based on page count and a two-proportion z-test against its siblings."""
    if len(branch_labels) < 5 or not sibling_labels:
        return len(branch_labels) >= 5
    branch_labels, sibling_labels = (
        [bad for bad in labels if bad is not None]
        for labels in (branch_labels, sibling_labels)
    )
    if (
        not branch_labels
        or not sibling_labels
        or len({*branch_labels, *sibling_labels}) == 1
    ):
        return False
    pooled_rate = sum(branch_labels + sibling_labels) / len(
        branch_labels + sibling_labels
    )
    rate_diff = sum(branch_labels) / len(branch_labels) - sum(sibling_labels) / len(
        sibling_labels
    )
    return rate_diff**2 >= 2.58**2 * pooled_rate * (1 - pooled_rate) * (
        1 / len(branch_labels) + 1 / len(sibling_labels)
    )


def reference_templates(pages, template=()):
    """Map each path shape to its template by recursively splitting one host's (segments, label) pairs."""
    depth, children = len(template), defaultdict(list)
    descendants = [(path, bad) for path, bad in pages if len(path) > depth]
    for segment in {path[depth] for path, _ in descendants}:
        branch_pages = [
            (path, bad) for path, bad in descendants if path[depth] == segment
        ]
        sibling_labels = [bad for path, bad in descendants if path[depth] != segment]
        children[
            (
                segment
                if is_distinct_branch([bad for _, bad in branch_pages], sibling_labels)
                else "*"
            )
        ] += branch_pages
    templates = {
        "/".join(path): "/" + "/".join(template)
        for path, _ in pages
        if len(path) == depth
    }
    for name, branch_pages in children.items():
        templates |= reference_templates(branch_pages, (*template, name))
    return templates


def test_longest_matching_rule_takes_precedence(spark, stored):
    pages = [(n, url, None) for n, url in enumerate(EXPECTED_URL_VERDICTS)]
    pages += [pages[0], (None, None, ""), (0, "://net/es/", "<p>")]
    result = url_verdicts(
        spark, stored(make_edge_case_rows(), [(907, 0), (None, None)], pages)
    ).collect()
    expected = [(page_id, *EXPECTED_URL_VERDICTS[url]) for page_id, url, _ in pages]
    assert in_order(row[:5] for row in result) == in_order(expected)


def test_variable_segments_become_wildcards(spark):
    expected_shapes = {
        "/news/2024/07//story-15.html": "news/{n}/{n}/story-{n}.html",
        "/u/123e4567-e89b-12d3-a456-426614174000/": "u/{id}",
        "/" + "face" * 50_000: "face" * 50_000,
        "/": "",
    }
    paths_df = create_small_df(spark, zip(expected_shapes), "path string")
    assert (
        dict(paths_df.select("path", normalize_path(col("path"))).collect())
        == expected_shapes
    )


def test_merges_similar_branches_and_blocks_low_quality_templates(spark):
    sections = ["tag", "tag", *(f"topic-{letter}" for letter in "abcdefghijklmnopqr")]
    urls = [f"http://site.org/{section}/{n}" for n in range(12) for section in sections]
    labels = [(n, "/tag/" in url) for n, url in enumerate(urls)]
    expected = {
        "http://tiny.org/tag/1": ("/*/*", "allow"),
        "http://site.org/tag/777": ("/tag/{n}", "block"),
        "http://site.org/tag/999": ("/tag/{n}", "allow"),
        "http://site.org/topic-c/777": ("/*/{n}", "allow"),
        "http://site.org/rare/777/deep/er": ("/*/{n}/*/*", "allow"),
        "http://site.org": ("/", "allow"),
    }
    labels += [(len(urls), True), (None, True), (len(urls) + 1, None)]
    classified_df = classify_urls(
        create_small_df(
            spark, enumerate([*urls, *expected]), "page_id long, url string"
        ),
        create_small_df(spark, labels, "page_id long, bad boolean"),
        [UrlRule(ALLOW, "site.org", "/tag/999")],
    )
    actual = [(row.template, row.verdict) for row in sorted(classified_df.collect())]
    assert actual[len(urls) :] == list(expected.values())


def test_blocks_low_quality_section_at_any_depth(spark):
    prefix = "/deep" * 300
    urls = [
        f"http://site.org{prefix}/{section}/{n}"
        for section in ("junk", "fine")
        for n in range(15)
    ]
    classified_df = classify_urls(
        create_small_df(spark, enumerate(urls), "page_id long, url string"),
        create_small_df(
            spark, enumerate("junk" in url for url in urls), "page_id long, bad boolean"
        ),
    )
    expected = {(prefix + "/junk/{n}", "block"), (prefix + "/fine/{n}", "allow")}
    assert {(row.template, row.verdict) for row in classified_df.collect()} == expected


def test_templates_match_recursive_reference(spark):
    rng = random.Random(1)
    pages_by_host = defaultdict(list)
    for _ in range(900):
        path = rng.choices("abc", (6, 3, 1), k=rng.randint(0, 10))
        is_bad = path[1:2] == ["c"] or path[7:8] == ["b"]
        pages_by_host[rng.choice("xxxy")].append(
            (path, is_bad if rng.random() < 0.8 else None)
        )
    rows = [
        (host, "/".join(path), bad)
        for host, pages in pages_by_host.items()
        for path, bad in pages
    ]
    templates_df = learn_templates(
        create_small_df(spark, rows, "host string, shape string, bad boolean")
    )

    expected = [
        (host, *entry)
        for host in pages_by_host
        for entry in reference_templates(pages_by_host[host]).items()
    ]
    assert any(template.startswith("/*/a/*/*/*/*/*/b") for *_, template in expected)
    assert in_order(
        templates_df.select("host", "shape", "template").collect()
    ) == in_order(expected)


def test_pages_inherit_labels_from_matching_documents(spark):
    texts = ["menu\nfine words here", "junk &&& <junk>", "never labelled", "menu"]
    html = [
        "<p>junk &amp;&amp;&amp; &lt;junk&gt;</p>",
        "<p><b>menu<br><p>fine words here</p>",
        "<p>never labelled</p>",
        "<p>menu</p>",
        None,
    ]
    labelled_df = label_pages(
        create_small_df(spark, enumerate(html), "page_id long, html string"),
        documents(spark, make_document_rows(texts)),
        create_small_df(
            spark, [(0, 1), (1, 0), (2, None), (3, 0)], "doc_id long, quality int"
        ),
        min_chars=10,
    )
    assert sorted(labelled_df.collect()) == [(0, True), (1, False)]
