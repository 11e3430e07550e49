"""What recurs on a site's pages without being its template."""

from rosterkit.llm.page_text import main_text


def test_recurring_content_stays(spark):
    pages = []
    for i in range(100):
        note = "<div>Out of print</div>" if i < 12 else ""
        items = f"<ul><li>Yes<li>item {i}</ul><table><tr><td>12<td>cell {i}</table>"
        pages.append((i, f"http://h.example/{i}", f"<body><div>Welcome</div>{note}{items}"))
        pages.append((1000 + i, f"http://g.example/{i}", f"<div>Welcome</div><article><div>Same</div><ul><li>Yes</ul><p>story {i}</article>"))
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Out of print\nYes\nitem 3\n12\ncell 3"
    assert found[50] == "Yes\nitem 50\n12\ncell 50"
    assert found[1003] == "Same\nYes\nstory 3"


def test_names_of_headings_and_paragraphs_drop_nothing(spark):
    body = (
        '<article><h2 id="related-work">Related work</h2><p class="share-price">It rose.</p><h2 id="search">Search</h2>'
        '<p>A <span class="menu">set menu</span> too.</p><div class="share">Share this</div></article>'
    )
    found = main_text(spark.createDataFrame([(1, "http://h.example/1", body)], "page_id long, url string, html string")).first()
    assert found.text == "Related work\nIt rose.\nSearch\nA set menu too."
