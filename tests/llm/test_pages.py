"""Main text of made-up pages, and license notices in made-up documents."""

from riskweave.llm.html_text import align, blocks, expression, extract_text, fold
from riskweave.llm.licenses import license_notices, scan_block

TOP = ("<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><nav><ul><li><a>Home</a>"
       "<li>News</ul></nav><!-- <p>no --><div class='cookie-notice'><p>We use cookies</p></div><div class=\"ad\">Buy</div>")
END = "<div id=comments><p>First!</p></div><aside>More</aside><form><p>Mail</p></form><footer>&copy; us</footer></body></html>"


def test_articles(spark):
    page = TOP + "<article><h1>A &amp;  title</h1><p><b>One.<br><p>Two\n <i>thr</i>ee&nbsp;&#233; 1 &lt; 2<ul><li>x<li>y</ul>" \
        "<div class=share>Share</div></article>" + END
    plain = TOP + "<div class=text><h1>Head</h1><p>Long text of the page</p><p>and more of it</p></div><div>x</div>" + END
    rows = [(1, "https://a.org/1", page), (2, "https://a.org/2?x", page.replace("<p>Two", "<h2>New</h2><p>Two")),
            (3, "http://b.org:80/", plain), (4, "https://a.org", None), (5, None, ""), (6, "https://a.org/cut", page[:page.index("<p>Two") + 8]),
            (7, "https://a.org/long", "<article>" + "<p>word</p>" * 30_000), (1, "https://a.org/1", page), (8, "x", "a < b & c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 host", "2 text")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    want = "A & title\nOne.\nTwo three é 1 < 2\nx\ny"
    assert got[1].text == want and got[1].n_chars == len(want)
    assert got[2].text == want.replace("Two", "New\nTwo") and got[3].text == "Head\nLong text of the page\nand more of it"
    assert (got[4].text, got[4].n_chars, got[5].text) == ("", 0, "") and got[6].text == "A & title\nOne.\nTwo t"[:-2]
    assert got[7].text == "\n".join(["word"] * 30_000) and got[8].text == "a < b & c"
    assert extract_text(pages).count() == 9 and extract_text(pages.limit(0)).count() == 0


def test_alignment_makes_groups_repeated_or_optional():
    assert expression(fold(list("abbbcdcde"))) == "(a) (b)+ (c d)+ (e)"
    merged = align(fold(list("abbce")), fold(list("abxe")))
    assert expression(merged) == "(a) (b)+ (c)? (x)? (e)"
    assert expression(align(merged, fold(list("ae")))) == "(a) (b)* (c)? (x)? (e)"
    assert blocks(None) == [] and blocks("<p>a<p>b") == [("p", "a"), ("p", "b")]


def test_inline_adverts_end_where_their_element_ends():
    page = "<p>One <span class=ad>buy <span>this</span> now</span> two <span>thr</span>ee</p>"
    assert [text for slot, text in blocks(page) if "-" not in slot] == ["One", "two three"]


def test_notices(documents):
    texts = {1: "Some text.\nLicensed under the Apache License, Version 2.0.\nMore.", 2: "RELEASED UNDER THE MIT LICENSE",
             3: "This work is licensed under the GNU General Public License, version 3. And Licensed under CC BY-NC 4.0.",
             4: "You need a license to drive a car in this town.", 5: None, 6: "", 7: "word " * 100_000,
             8: "Licensed under the Apache License, Version 1.1.", 9: "This code is released under the popular MIT License."}
    rows = license_notices(documents(texts)).collect()
    assert sorted((r.doc_id, r.block, r.license) for r in rows) == [
        (1, 1, "Apache-2.0"), (2, 0, "MIT"), (3, 0, "GPL-3.0"), (3, 1, "CC-BY-NC-4.0"), (9, 0, "MIT")]
    assert license_notices(documents([])).count() == 0


def test_differences_in_wording_are_exact():
    found = scan_block("Released under the well known MIT License")
    assert found is None or found.differences == "+well +known"
    exact = scan_block("This work is licensed under the GNU Lesser General Public License, version 3.")
    assert (exact.license, exact.n_differences) == ("LGPL-3.0", 0) and exact.saved > 0.3


def test_notices_in_other_wordings(documents):
    wrapped = ("# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and associated\n"
               "# documentation files (the \"Software\"), to deal in the Software without\n# restriction, including the rights to use it.")
    texts = {1: "Copyright 2020 Somebody. All rights reserved.", 2: "Licensed under the MIT License", 3: f"A heading\n\n{wrapped}",
             4: "This is licensed under the MIT License or the Apache License, Version 2.0, at your choice.",
             5: "Under this roof the work of many years is kept, and it was released under the MIT License",
             6: "She read about birds and the MIT license plate.", 7: "All rights\nreserved"}
    rows = license_notices(documents(texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [
        (1, "All-Rights-Reserved"), (2, "MIT"), (3, "MIT"), (4, "Apache-2.0"), (4, "MIT"), (5, "MIT"), (7, "All-Rights-Reserved")]


def test_whole_licenses_headers_and_headings(documents):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
           "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this list "
           "of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with "
           "the distribution.\n\n")
    third = ("3. Neither the name of the author nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.\n\n")
    end = "THIS SOFTWARE IS PROVIDED \"AS IS\". Other text."
    texts = {1: bsd + third + end, 2: bsd + end, 3: "This is not licensed under the MIT License.",
             4: "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
                "License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any "
                "later version.",
             5: "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies.\n\n" + end,
             6: "// SPDX-License-Identifier: MIT\npackage main", 7: "# MIT License\n\nCopyright 2020",
             8: "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
             9: "Licensed under the GNU Library General Public License, version 2."}
    assert sorted((r.doc_id, r.license) for r in license_notices(documents(texts)).collect()) == [
        (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (4, "GPL-3.0"), (5, "ISC"), (6, "MIT"), (7, "MIT"), (8, "CC-BY-SA-4.0")]


def test_each_layout_of_a_host_has_its_own_article(spark):
    pages = {1: TOP + "<article><p>In an article</article>" + END,
             2: TOP + "<h1>Title</h1><p>Text right below the body</p><ul><li>one<li>two</ul>" + END,
             3: TOP + "<div class=story><div><h2>Other</h2><p>A second layout of the same host</p></div></div>" + END}
    rows = [(i, f"https://a.org/{i}", page) for i, page in pages.items()]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "In an article", 2: "Title\nText right below the body\none\ntwo", 3: "Other\nA second layout of the same host"}


def test_text_that_all_pages_repeat_is_template(spark):
    beside = "".join(f"<div class={name}><p>About {i}</p></div>" for i, name in enumerate(["qzx", "wvk", "jjr"]))
    rows = [(i, f"https://a.org/{i}", f"<article><h1>Title {i}</h1>{beside}<p>Text {i}</p><h2>Summary</h2><p>End {i % 2}</p></article>")
            for i in range(8)]
    rows += [(i, "https://b.org/same", "<article><h1>Copied</h1><p>everywhere</p></article>") for i in range(10, 20)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\nText 3\nSummary\nEnd 1" and got[12] == "Copied\neverywhere"


def test_elements_that_no_reader_takes_for_the_article():
    free = lambda page: [text for slot, text in blocks(page) if "-" not in {n[:1] for n in slot.split("/")}]
    names = ("reader-comments comment-thread page-footer newsletter-signup related-posts share-buttons promo-teaser gdpr-banner "
             "cookie-consent-dialog").split()
    page = "<article class='post'><p>a</p>" + "".join(f"<div class={n}><p>{n}</p></div>" for n in names) + \
        "<div hidden>b</div><p title='not hidden here'>c</p><p style='display: none'>d</p></article><article class=comment>e</article>"
    assert free(page) == ["a", "c"]


def test_names_of_elements_count_as_a_whole():
    free = lambda page: [text for slot, text in blocks(page) if "-" not in {n[:1] for n in slot.split("/")}]
    page = "<body class='no-sidebar menu'><article class='post comment-open'><p>a</p><div class='sidebar-left'>b</div>" \
        "<div class='has-sidebar'>c</div><div id=cookie-notice>d</div></article></body>"
    assert free(page) == ["a", "c"]
