"""Articles of any length give their text, with or without an element or names of their own."""

from __future__ import annotations

from aspectra.llm.html_text import page_texts

# A made-up page.
FIRST = "The council met on Tuesday evening and agreed to repair the old stone bridge before winter."
SECOND = "Work starts in May, and traffic will be sent around the town for about six weeks."
NAV = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>'
FOOTER = "<footer><p>Copyright of this page</p></footer>"
FRAMES = ("{}", "<div>{}</div>", "<div><div>{}</div></div>", "<main>{}</main>", "<article>{}</article>",
          '<div class="content">{}</div>')


def test_articles_in_any_frame(spark):
    texts = [[FIRST], [FIRST, SECOND], [FIRST, SECOND] * 3]
    wanted, pages = {}, []
    for frame in FRAMES:
        for text in texts:
            wanted[len(pages)] = "\n\n".join(text)
            article = frame.format("".join(f"<p>{t}</p>" for t in text))
            pages.append((len(pages), "u", f"<html><body>{NAV}{article}{FOOTER}</body></html>"))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(frame).collect()} == wanted
