"""Made-up forum pages for golden tests (invented markup, names and addresses)."""

SITE = "https://forum.example"


def post_page(
    header=(("作者", "u1 (小明)"), ("看板", "Demo"), ("標題", "[問卦] 甲"), ("時間", "Tue Dec 31 23:58:09 2019")),
    body="\n第一行\na  b   c &amp;\n<span class=\"f6\">: quoted</span>\n　尾聲\n\n--\n",
    origin='<span class="f2">※ 發信站: demo, 來自: 1234.5.6.7890\n</span>',
    link='<span class="f2">※ 文章網址: <a href="https://forum.example/bbs/Demo/M.1.A.html">x</a>\n</span>',
    comments=(
        '<div class="push"><span class="hl push-tag">推 </span><span class="push-userid">u2</span>'
        '<span class="push-content">: 重點: 好用 </span><span class="push-ipdatetime"> 198.51.100.7 01/01 00:02\n</span></div>',
    ),
):
    meta = "".join(
        f'<div class="article-metaline"><span class="article-meta-tag">{k}</span>'
        f'<span class="article-meta-value">{v}</span></div>'
        for k, v in header
    )
    return (
        '<html><body><div id="main-content" class="bbs-screen">'
        + meta + body + origin + link + "".join(comments)
        + "</div></body></html>"
    )


def listing_page(board="Demo", prev=41, entries=None):
    if entries is None:
        entries = [
            ('<a href="/bbs/Demo/M.1.A.html">[問卦] 甲</a>', "12/31"),
            ("(本文已被刪除)", "12/31"),
            ('<a href="/bbs/Other/M.3.A.html">乙 &amp; 丙</a>', " 1/01"),
            ('<a href="/bbs/Demo/M.4.A.html">Re: 看到公告了</a>', " 1/01"),
            ('<a href="/bbs/Demo/M.5.A.html">[協尋] 貓</a>', " 1/01"),
        ]
    bar = (
        '<div class="btn-group btn-group-paging">'
        f'<a class="btn wide" href="/bbs/{board}/index1.html">最舊</a>'
        + (f'<a class="btn wide" href="/bbs/{board}/index{prev}.html">&lsaquo; 上頁</a>' if prev else
           '<a class="btn wide disabled">&lsaquo; 上頁</a>')
        + "</div>"
    )
    rows = "".join(
        f'<div class="r-ent"><div class="title"> {t} </div><div class="meta"><div class="date">{d}</div></div></div>'
        for t, d in entries
    )
    return "<html><body>" + bar + rows + "</body></html>"
