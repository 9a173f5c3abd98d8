"""Main text of made-up pages that break simple readers of markup."""

import time

import pytest

from queueframe.llm.html_text import main_text


@pytest.mark.parametrize("page,text", [
    ("<article><p>one two three four</p><svg width=1/><p>five six seven</p></article>", "one two three four\nfive six seven"),
    ("<article><p>one two three</p><svg><text>drawn words</text></svg><p>four five six</p></article>", "one two three\nfour five six"),
    ("<article><p>one two three</p><template><p>four five six</article>", "one two three\nfour five six"),
    ("<article><p>one two three</p></article><script>var a = 'never closed'; <p>four five six", "one two three"),
    ("<article><p>one two three</p><!-- never closed <p>four five six</p></article>", "one two three"),
    ("<article><p>this one is about us</p><section id='related-work'><p>earlier studies</p></section><div class='form-factor'>small cases</div></article>",
     "this one is about us\nearlier studies\nsmall cases"),
    ("<article><p>this one is about us</p><div class='related-links'><p>more news</p></div><div class='comment-form'>say it</div></article>",
     "this one is about us"),
])
def test_no_text_is_lost_or_added(page, text):
    assert main_text(page, {}) == text


@pytest.mark.parametrize("part", ["<div>a b", "<div><p>a b</p>", "<select>a b", "</nav>a b", "<svg/>a b"])
def test_time_grows_with_the_page(part):
    begin = time.process_time()
    text = main_text(part * 150_000, {})
    assert text.count("a b") == 150_000 and time.process_time() - begin < 30
