"""Page extraction, near-duplicate vectors, components and the whole pipeline."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import components, pages, vectors


def test_components_of_chains_and_hubs(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    hub = [(1000 + k, 999) for k in range(300)]
    links = spark.createDataFrame([*chain, *hub, (5000, 5000), (None, 3)], "a long, b long")
    found = {x.id: x.component for x in components.connected_components(links).collect()}
    assert found == {**{k: 0 for k in range(200)}, **{k: 999 for k in range(999, 1300)}}
    assert components.connected_components(links.limit(0)).count() == 0


def page(number: int, body: str) -> str:
    return (
        f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div>Welcome &amp; enjoy</div>"
        f"<article><h1>Title {number}</h1>{body}<div><span>Read our other stories</span></div><p>Quoted everywhere.</p>"
        f"<section class='reader-comments'><p>First!</p></section></article><footer>&copy; us</footer></body></html>"
    )


def test_site_template_goes_and_prose_stays(spark):
    rows = [(k, f"https://A.example/{k}", page(k, f"<p><b>One {k}<br><p>a &lt;  b\n c{k}</p><ul><li>x{k}<li>y{k}</ul>"), "extra") for k in range(8)]
    rows += [(10, None, None, None), (11, "::not a url", page(11, ""), None), (12, "https://b.example/", "", None), (13, "https://b.example/", "<p>plain <i>text</i>", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {x.page_id: x.main_text for x in pages.extract_main_text(table).collect()}
    assert found[3] == "Title 3\nOne 3\na < b c3\nx3\ny3"
    assert found[10] == "" and found[12] == "" and found[13] == "plain text"
    assert found[11] == "Title 11\nRead our other stories\nQuoted everywhere."  # no site to compare with
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_template_has_any_tag_and_whole_lines(spark):
    notice = "<p>Write to us.</p><ul><li>Our shop</li><li>Our app</li></ul>"
    quoted = "<blockquote>Quoted by some.</blockquote>"
    rows = [(f"https://a.example/{k}", f"<article><p>Day {k} in <b>Rome</b></p>{quoted * (k < 9)}{notice}</article>") for k in range(30)]
    rows += [(f"https://a.example/copy{k}", "<article><p>One page</p><p>held often</p></article>") for k in range(30)]
    found = {x.url: x.main_text for x in pages.extract_main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert found["https://a.example/1"] == "Day 1 in Rome\nQuoted by some."
    assert found["https://a.example/9"] == "Day 9 in Rome"
    assert found["https://a.example/copy9"] == "One page\nheld often"


def test_all_articles_of_a_page_are_main_text():
    parts = "<article><p>Part one, the longest</p></article><nav>Menu</nav><article class='tag-comment'><p>Part two</p></article>"
    comments = "<article class='comment even'><p>First!</p></article><div class='comments'><article>Second!</article></div>"
    assert pages.extract(f"<body><p>Aside</p>{parts}{comments}</body>", set()) == "Part one, the longest\nPart two"
    assert pages.extract(f"<main><p>Lead</p>{parts}{comments}</main>", set()) == "Lead\nPart one, the longest\nPart two"


def test_malformed_markup_is_read():
    assert pages.extract("<p>one<![foo[x]]>two</p><![CDATA[ three ]]><p>four<![if !IE]>", set()) == "onetwo\nfour"
    unclosed = "<b>" * 30_000 + "</i>" * 30_000 + "<div>text</div>" * 3
    start = time.process_time()
    assert pages.extract(f"<article>{unclosed}</article>", set()) == "text\ntext\ntext"
    assert time.process_time() - start < 5


def test_vector_links_equal_all_comparisons(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=16)
        for _ in range(int(rng.integers(1, 12))):
            rows.append((len(rows), (centre + rng.normal(size=16) * rng.choice([0, 0.05, 0.12])).astype(np.float32).tolist(), int(rng.integers(0, 2))))
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]
    rows += [(len(rows) + k, x, 0) for k, x in enumerate(odd)] + [(len(rows) + len(odd), rows[0][1], None)]
    sound = [(k, np.array(x, float) / np.linalg.norm(np.array(x, float)), y) for k, x, y in rows[: -len(odd) - 1]]
    links = {(a, b) for a, x, p in sound for b, y, q in sound if a != b and p == q and x @ y >= 0.98}
    component = {k: k for k, _, _ in rows}
    for _ in rows:
        for a, b in links:
            component[a] = min(component[a], component[b])
    want = {k: (sum(a == k for a, _ in links), component[k]) for k, _, _ in rows}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("id", F.lit("extra"))
    for cell in (4096, 16):  # the small size splits the lists
        got = {x.vec_id: (x.n_links, x.component_id) for x in vectors.near_duplicate_vectors(table, cell=cell).collect()}
        assert got == want
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(k, [1.0, 2.0, float(k // 2 * 9)], 0) for k in range(6)] + [(k, [3.0, 1.0], 0) for k in range(6, 9)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), min_cosine=0.9999)
    got = {x.vec_id: (x.n_links, x.component_id) for x in found.collect()}
    assert [got[k] for k in (0, 1, 6, 7, 8)] == [(1, 0), (1, 0), (2, 6), (2, 6), (2, 6)]


def test_stages_keep_columns_and_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", None, "s", 0), (-2, "x" * 300_000, "en", None, None)], docs.schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = docs.unionByName(odd).withColumn("label", F.lit(1)).withColumn("print", F.lit(2))
        assert stage(spark, rows, folder).columns == rows.columns
        assert stage(spark, rows, folder).count() > 0
        assert stage(spark, rows.limit(0), folder).count() == 0


def test_pipeline_runs(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    kept = found.select("doc_id").distinct().count()
    assert 600 < kept < 1000
