"""Whole page layouts that hide or surround an article; all pages are made up for the test."""

import pytest

from kestrel.llm.main_text import extract_articles, extract_text

STORY = [f"Part {i} tells of the river, the old mill, and its keeper, at some length indeed." for i in range(8)]
BODY = "".join(f"<p>{p}</p>" for p in STORY)


@pytest.mark.parametrize("around", [
    '<div class="elementor-widget">%s</div>',
    '<div class="site-content has-sidebar">%s</div>',
    '<div class="layout sidebar-right"><article>%s</article></div>',
    '<div class="post no-comments">%s</div>',
    "<form>%s</form>",
])
def test_names_on_wrappers_do_not_drop_the_article(around):
    page = f'<nav>Home</nav>{around % BODY}<div class="sidebar"><p>Other stories, now in here.</p></div><footer>End</footer>'
    assert extract_text(page).split("\n") == STORY


def test_comments_marked_up_as_articles_go():
    comment = '<article class="comment"><p>I like this, thanks to you, and everyone else in there.</p></article>'
    assert extract_text(f"<article>{BODY}</article>{comment * 4}").split("\n") == STORY


@pytest.mark.parametrize("broken", ["<![foo[ x ]]>", "<![ x ]>", "<!x>", "</>", "<?x>"])
def test_malformed_declarations_are_comments(broken):
    assert extract_text(broken + BODY).split("\n") == STORY


def test_null_empty_and_no_pages(spark):
    pages = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, BODY, None), (3, BODY, None)], "id long, html string, text string")
    got = extract_articles(pages).select("id", "text").collect()
    assert sorted(map(tuple, got)) == [(1, ""), (2, ""), (3, "\n".join(STORY)), (3, "\n".join(STORY))]
    assert extract_articles(pages.limit(0)).count() == 0
