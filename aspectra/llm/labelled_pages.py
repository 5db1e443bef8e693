"""Made-up pages with their main content marked, to train the page model on.

Pages are put together from frames, articles and surrounding parts as they
are common on the web.  ``data-main`` marks the element that holds the content, ``data-other`` an
element within it that doesn't belong to it.
"""

from __future__ import annotations

from random import Random

PROSE = ("The river rose again last night, and the lower meadows stood under water by dawn.",
         "Nobody in the village had expected it so early in the year.",
         "A short note.", "Yes.", "What the measurements say",
         "Engineers now want to widen the old channel, which was dug by hand a century ago, "
         "so that the spring floods find a way around the houses.")

ARTICLES = ("<article data-main>{}</article>", "<main data-main>{}</main>", "<main><article data-main>{}</article></main>",
            '<div class="content" data-main>{}</div>', '<div id="post" class="entry-content" data-main>{}</div>',
            '<div class="article body" data-main>{}</div>', '<section class="story text" data-main>{}</section>',
            '<div class="{name}" data-main>{}</div>', "<div data-main>{}</div>", "<main data-main>{}</main>")

#: Names of elements that hold a whole page.
WRAPPERS = ("page", "wrapper", "container", "site", "layout grid", "outer")

BEFORE = ('<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">World news</a></li></ul></nav>',
          '<header><h1>The Daily Example</h1><p>Independent since 1990</p></header>',
          '<div class="menu navigation"><a href="/">Home</a> <a href="/about">About</a></div>',
          '<div id="header" class="top banner"><p>The Daily Example</p></div>',
          '<div class="ad">Buy two lamps and pay for one.</div>',
          '<div class="ads advert advertisement sponsored promo">A better sofa for less money, this week only.</div>',
          '<div class="cookie consent notice" role="dialog"><p>We use cookies to improve this site. '
          'Please accept them.</p></div>',
          '<div class="alert banner popup modal overlay">Our shop is closed on Monday.</div>',
          '<ol class="breadcrumb breadcrumbs"><li><a href="/">Home</a></li><li>News</li></ol>')

AFTER = ('<footer>&copy; example.org &middot; All the small print of the site.</footer>',
         '<div id="footer" class="footer bottom copyright legal"><p>Terms and privacy</p></div>',
         '<aside><h2>Most read</h2><ul><li><a href="/x">Ten quiet lakes</a></li></ul></aside>',
         '<div class="sidebar widget side"><h3>About us</h3><p>We write about rivers and lakes.</p></div>',
         '<form action="/s"><p>Search this site or subscribe to our letter.</p><button>Go</button></form>',
         '<div class="newsletter subscribe signup"><p>Get one letter a week.</p></div>',
         '<section id="comments" class="comments"><h2>Comments</h2><div class="comment reply"><p>I live there, and '
         'it was worse than the report says.</p></div></section>',
         '<ul class="commentlist discussion responses"><li><p>Thank you for this long and careful report.</p></li></ul>',
         '<div class="related recommended more"><a href="/y">The last ferry</a></div>',
         '<div class="share social tags"><a href="/t">Share</a> <a href="/m">Mail</a></div>')

#: Parts that also stand inside the content element without belonging to the content.
WITHIN = ('<aside class="related"><p>Read also: <a href="/z">A dry summer</a></p></aside>',
          '<div class="ad advertisement"><p>Boots for wet days.</p></div>',
          '<form><p>Subscribe to read more.</p></form>', '<footer><p>Filed under news.</p></footer>',
          '<nav><a href="/p">Previous</a> <a href="/n">Next</a></nav>',
          '<div class="comments"><p>Well said.</p></div>')


def labelled_pages(n: int = 240, seed: int = 4) -> list[str]:
    rng = Random(seed)

    def prose() -> str:
        text = " ".join(rng.choices(PROSE, k=rng.choice([1, 1, 2, 6])))
        return rng.choice(["<p>{}</p>", "<p>{}", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>",
                           "<blockquote><p>{}</p></blockquote>", "<p><b>{}<br>", "<pre>{}</pre>", "<div>{}</div>",
                           "<table><tr><td>{}</td></tr></table>", "<figure><figcaption>{}</figcaption></figure>",
                           '<section><h3>{}</h3><p>{}</p></section>']).replace("{}", text)

    pages = []
    for i in range(n):
        parts = ["<h1>High water</h1>", *(prose() for _ in range(rng.randint(1, 7)))]
        if i % 5 == 0:
            parts = [f"<h1>{PROSE[2]}</h1>", f"<p>{rng.choice(PROSE[2:5])}</p>"][rng.randint(0, 1):]
        elif i % 5 < 3:  # short articles without a heading
            parts = [f"<p>{' '.join(rng.sample(PROSE, 2))}</p>" for _ in range(rng.choice([1, 1, 2, 4]))]
        article = rng.choice(ARTICLES + 3 * ARTICLES[-3:])
        if i % 3 == 0:
            at = rng.randrange(1, len(parts) + 1)
            parts.insert(at, rng.choice(WITHIN).replace(">", " data-other>", 1))
        if i % 3 == 1:  # the article stands in the body, without an element of its own
            article = "{}"
            parts = [part if "data-other" in part else part.replace(">", " data-main>", 1) for part in parts]
        before, after = rng.sample(BEFORE, rng.randint(1, 3)), rng.sample(AFTER, rng.randint(1, 3))
        article = article.replace("{name}", "".join(rng.choices("abcdefghij", k=6)))  # a name that says nothing
        body = "".join([*before, article.replace("{}", "".join(parts)), *after])
        if i % 4 == 0:
            body = f'<div class="{rng.choice(WRAPPERS)}">{body}</div>'
        pages.append(f"<html><head><title>High water</title></head><body>{body}</body></html>")
    return pages
