"""Declarative selectors for the ad fields on a result page. To support a new card design, add a ``Layout``."""

from dataclasses import dataclass

from homeworth.runtime.tasks import register_module_by_value

register_module_by_value(__name__)


@dataclass(frozen=True)
class Element:
    """A selector that matches a start tag by name and, optionally, CSS class, exact title and style substring."""

    tag: str
    css_class: str | None = None
    title: str | None = None
    style: str = ""

    def matches(self, attributes: dict[str, str]) -> bool:
        return (
            (
                self.css_class is None
                or self.css_class in attributes.get("class", "").split()
            )
            and (self.title is None or self.title == attributes.get("title"))
            and self.style in attributes.get("style", "")
        )


@dataclass(frozen=True)
class Field:
    """An extraction rule that takes the first text node of the element matched by the descendant selectors in ``path``.

    With a ``label``, the first element of the path must directly follow a caption containing that label. With
    ``any_depth``, text in descendants of the matched element also counts.
    """

    name: str
    path: tuple[Element, ...]
    label: str = ""
    any_depth: bool = False


@dataclass(frozen=True)
class Layout:
    """A card design: the ad's container selector, its fields and an optional selector for field captions."""

    name: str
    card: Element
    fields: tuple[Field, ...]
    caption: Element | None = None


# The label that the listing site displays for each field.
LABELS = {
    "price": "Цена",
    "property_type": "Вид на имота",
    "size": "Квадратура",
    "construction_type": "Вид строителство",
    "year_built": "Година на строителство",
    "floor_number": "Номер на етажа",
    "floor_type": "Етаж",
}


def _captioned_field(name: str, label: str) -> Field:
    path = (Element("div", "ads-params-cell"), Element("span", "ads-params-single"))
    return Field(name, path, label=f"{label}:", any_depth=True)


def _titled_field(name: str, label: str) -> Field:
    amount_path = (
        (Element("span", style="white-space: nowrap"),) if name == "price" else ()
    )
    return Field(name, (Element("span", "ads-params-multi", title=label), *amount_path))


TOP_LAYOUT = Layout(
    name="top",
    card=Element("div", "listtop-params"),
    caption=Element("div", "ads-param-title"),
    fields=(
        Field("location", (Element("div", "listtop-item-address"), Element("i"))),
        *(_captioned_field(name, label) for name, label in LABELS.items()),
    ),
)

VIP_LAYOUT = Layout(
    name="vip",
    card=Element("div", "listvip-params"),
    fields=(
        Field("location", (Element("div", "listvip-item-address"), Element("i"))),
        *(_titled_field(name, label) for name, label in LABELS.items()),
    ),
)

# Listed in the order in which a page's cards are written to a feed.
LAYOUTS = (TOP_LAYOUT, VIP_LAYOUT)
