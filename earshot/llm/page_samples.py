"""Labelled sample pages that the main-text model learns from.

An element marked ``data-main`` starts main text and one marked ``data-off``
starts something else; elements inside follow their parent. The pages combine
common layouts with the names that sites give to their parts. All text is made up.
"""

from __future__ import annotations

MAIN_NAMES = ("content article post entry story main body text page single blog news prose document maincontent "
              "articlebody postbody entrycontent").split()
OFF_NAMES = ("nav menu navbar navigation sidebar footer header masthead topbar breadcrumb breadcrumbs related share "
             "social cookie cookies consent notice banner alert popup modal ad ads advert advertisement sponsor "
             "sponsored promo newsletter subscribe signup login search comments comment reply replies discussion "
             "respond disqus widget pagination pager copyright toolbar tags recommended trending links legal gdpr "
             "privacy paywall toc skip").split()

_LINKS = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>Topics</a></li><li><a href='/c'>About</a></li></ul>"
_BODY = ("<h1>A day at the river</h1><p>The boats left early and came back late.</p><h2>Later</h2>"
         "<p>Nobody minded, as <a href='/w'>the weather</a> held.</p><ul><li>Bread</li><li>Cheese</li></ul>"
         "<blockquote><p>We stayed.</p></blockquote><table><tr><td>Boats</td><td>4</td></tr></table>"
         "<figure><figcaption>The pier</figcaption></figure><pre>a b</pre><div><p>The end.</p></div>")


def labelled_pages() -> list[str]:
    """Every layout with every name once."""
    pages = []
    for at, off in enumerate(OFF_NAMES):
        name = MAIN_NAMES[at % len(MAIN_NAMES)]
        other = OFF_NAMES[(at + 7) % len(OFF_NAMES)]
        part = f"<div class='{off}' data-off>{_LINKS}<p>Some other words.</p><div><p>And more.</p></div></div>"
        small = f"<section id='{other}' data-off><h3>More</h3><p>Short words.</p><div>By someone</div></section>"
        said = f"<div data-off><h3>{off.title()}</h3><p>Some other words.</p><div><p>And more.</p></div><div>By others.</div></div>"
        pages += [
            f"<body><header data-off><div>Site</div>{_LINKS}</header><nav data-off>{_LINKS}</nav>{part}"
            f"<article data-main><header><h1>Title</h1><p>Lead</p></header>{_BODY}{small}</article>"
            f"<aside data-off><p>Aside</p>{_LINKS}</aside><footer data-off><p>Rights</p><div>2020</div></footer></body>",
            f"<body>{part}<main data-main><section>{_BODY}</section><aside data-off><p>Aside</p></aside>"
            f"<form data-off><p>Name</p><div>Send</div></form></main>{small}<footer data-off>Rights</footer></body>",
            f"<body><div id='wrapper'>{part}<div class='{name}' data-main>{_BODY}{small}</div>{small}</div></body>",
            f"<body><div><div class='{name}' data-main>{_BODY}<footer data-off>Filed under</footer>{part}</div></div>"
            f"<dialog data-off><p>Welcome</p></dialog><form data-off><div>Find</div></form></body>",
            f"<body><div>{part}</div><h1 data-main>Title</h1><p data-main>One</p><p data-main>Two</p>"
            f"<div><p data-main>Three</p></div>{small}<footer data-off><p>Rights</p></footer></body>",
            # Layouts without names, where only the text tells the parts.
            f"<body><div data-off>{_LINKS}</div><h1 data-main>Title</h1><div data-main>The boats left early.</div>"
            f"<div data-main>They came back late.</div><p data-main>Nobody minded.</p>{said}<div class='{off}' data-off>Some other words.</div>"
            f"<footer data-off>All rights reserved.</footer><div data-off>Rights</div></body>",
            f"<body>{_LINKS.replace('<ul>', '<ul data-off>')}<h1 data-main>Title</h1><p data-main>The boats left early.</p>{said}</body>",
            f"<body><table><tr><td data-off>{_LINKS}</td><td data-main>{_BODY}{said}</td></tr></table></body>",
            f"<body><div><div><div><div><div data-off>{_LINKS}</div><div data-main>{_BODY}{said}</div></div></div></div></div></body>",
        ]
    return pages
