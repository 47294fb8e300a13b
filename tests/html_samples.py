"""HTML builders for search result and review pages. All listings, authors and reviews are synthetic."""


def card(
    price="250 000 €",
    title="Maison à vendre",
    facts="4 pièces, 62,5 m²",
    city="Valmont (01500)",
) -> str:
    parts = [
        (
            f'<div class="css-p" aria-label="{price}"><span>{price}</span></div>'
            if price is not None
            else ""
        ),
        f'<div class="line css-t">{title}</div>' if title is not None else "",
        (
            f'<div data-testid="classified-card-key-facts">{facts}</div>'
            if facts is not None
            else ""
        ),
        (
            f'<div data-testid="cardmfe-description-box-address">{city}<br></div>'
            if city is not None
            else ""
        ),
    ]
    return (
        '<div data-testid="cardmfe-description-box-text-test-id">'
        + "\n".join(parts)
        + "</div>"
    )


def listing_card_html(link_title: str | None, content: str = "") -> str:
    title_attr = "" if link_title is None else f' title="{link_title}"'
    link = f'<a data-testid="card-mfe-covering-link-testid"{title_attr}></a>'
    return f'<div data-testid="serp-core-classified-card-testid">{link}{content}</div>'


def heading(text: str) -> str:
    return f'<h1 data-testid="serp-title-variant-b-testid">{text}</h1>'


def review_html(
    comment_id="1",
    text="Très calme",
    author="ana",
    day="3/4/2024",
    rating="4,5",
    criteria=(),
    likes="2",
    classes="",
) -> str:
    id_attr = "" if comment_id is None else f' data-pouce="{comment_id}"'
    fields = {"auteur": author, "date": day, "note_total": rating}
    header = "".join(
        f'<span class="{name}">{value}</span>'
        for name, value in fields.items()
        if value is not None
    )
    scores = "".join(
        f'<span title="{title}">{value}</span>' for title, value in criteria
    )
    body = "" if text is None else f'<p class="description">{text}</p>'
    votes = (
        f'<a class="pouce" data-pouce="1"><i></i><span>{likes}</span></a>'
        if likes is not None
        else ""
    )
    return f'<div class="commentaire {classes}"{id_attr}>{header}<div class="notes">{scores}</div>{body}{votes}</div>'


def page(*content: str) -> str:
    return f"<!DOCTYPE html><html><head><meta charset=utf-8></head><body><main>{''.join(content)}</main></body></html>"
