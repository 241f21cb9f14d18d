"""Host templates, modelled as nested token classes, and template-based main text extraction."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from changeweir.llm.html_tokens import LAYOUT_TAGS, HEADING_TAGS, Block, Element, Page

# Parent id of top-level classes.
ROOT_CLASS_ID = 0
# Score multiplier for text inside an <article> element.
_ARTICLE_BONUS = 4
# In these tags, link-heavy text is treated as navigation even within the main content.
_LINK_CONTAINER_TAGS = LAYOUT_TAGS | {"li"}


@dataclass
class TemplateMatch:
    """The result of matching a page against a template.

    ``parents`` maps each class on the page to the class that encloses its first occurrence.
    ``broken`` holds the classes that are out of order or overlap a higher-priority class.
    """

    parents: dict[int, int]
    broken: set[int]


class Template:
    """A host's token classes, in descending priority order.

    Each class has an ``id``, ordered ``members``, a ``fixed`` flag (same occurrence count on every
    page that has it) and an optional ``parent``. Each member has a ``token``. For start tags,
    ``slot_size`` is the mean text length per page directly inside the element, and ``stock`` marks
    slots whose text is nearly all boilerplate shared by many pages, such as rotating adverts.
    """

    def __init__(self, classes: Sequence[dict] | None):
        classes = classes or ()
        self._ranks = {
            token_class["id"]: rank for rank, token_class in enumerate(classes)
        }
        self._parents = {
            token_class["id"]: token_class.get("parent") for token_class in classes
        }
        self._roles = {}
        self._slot_sizes = {}
        self._fixed = set()
        self._stock = set()
        for token_class in classes:
            for pos, member in enumerate(token_class["members"]):
                token = member["token"]
                self._roles[token] = token_class["id"], pos, len(token_class["members"])
                self._slot_sizes[token] = member.get("slot_size")
                if token_class.get("fixed"):
                    self._fixed.add(token)
                if member.get("stock"):
                    self._stock.add(token)

    def fit(self, tokens: Sequence[int]) -> TemplateMatch:
        """Check that each class's tokens appear in order and that classes nest without overlap."""
        result, stack, next_pos = TemplateMatch({}, set()), [], defaultdict(int)
        for class_id, pos, size in filter(None, map(self._roles.get, tokens)):
            result.parents.setdefault(class_id, stack[-1] if stack else ROOT_CLASS_ID)
            if class_id in result.broken:
                continue
            conflicts = (
                stack[stack.index(class_id) + 1 :]
                if pos and pos == next_pos[class_id]
                else []
            )
            if pos != next_pos[class_id] or any(
                self._ranks[c] < self._ranks[class_id] for c in conflicts
            ):
                conflicts = [class_id]
            elif not pos:
                stack.append(class_id)
            next_pos[class_id] = (pos + 1) % size
            if conflicts or not next_pos[class_id]:
                result.broken.update(conflicts)
                stack = [c for c in stack if c not in result.broken and next_pos[c]]
        result.broken.update(stack)
        return result

    def main_text(self, page: Page) -> str:
        """Return the non-template blocks of the page's main content, joined by blank lines."""
        result = self.fit(page.tokens)
        matched_classes = {
            class_id
            for class_id, parent in result.parents.items()
            if class_id not in result.broken
            and (
                parent == self._parents[class_id]
                or self._parents[class_id] not in self._ranks
            )
        }
        content_blocks = [block for block in page.blocks if not block.holder.furniture]
        slot_blocks = [
            block
            for block in content_blocks
            if self._roles.get(page.tokens[block.place], [None])[0]
            not in matched_classes
        ]
        # Fall back for hosts that serve one article at many URLs, where all text looks like template.
        blocks = self._main_part(slot_blocks, self._stock) or self._main_part(
            content_blocks, set()
        )
        return "\n\n".join(block.text for block in blocks)

    def _main_part(
        self, blocks: list[Block], boilerplate_slots: set[int]
    ) -> list[Block]:
        """Return the blocks of the container with the most text, excluding nested boilerplate."""
        find_container = _AncestorFinder(Element.holds_a_part)
        sizes = self._amounts(
            [block for block in blocks if not _is_mostly_links(block)], find_container
        )
        if not sizes:
            return []
        best = max(
            sizes,
            key=lambda element: sizes[element] * _ARTICLE_BONUS**element.in_article,
        )
        main = _AncestorFinder(lambda element: element.tag == "article")(best) or best

        # Containers with the same token continue the text, unless their count is fixed, in which
        # case each has its own role.
        is_repeatable = main.named and main.token not in self._fixed
        find_main = _AncestorFinder(
            lambda element: element is main
            or (is_repeatable and element.token == main.token)
        )
        positions = [block.place for block in blocks if find_main(block.holder)]
        find_form = _AncestorFinder(lambda element: element.tag == "form")

        def is_main_content(block: Block) -> bool:
            element = block.holder
            is_boilerplate = element.token in boilerplate_slots and find_container(
                element
            ) not in (best, main)
            if is_boilerplate or find_form(element) not in (None, find_form(best)):
                return False
            is_subheading = (
                element.tag in HEADING_TAGS and element.parent is main.parent
            )
            return bool(find_main(element)) or (
                is_subheading and positions[0] < block.place < positions[-1]
            )

        main_blocks = list(filter(is_main_content, blocks))
        if all(block.holder.tag != "h1" for block in main_blocks):
            preceding = [
                b for b in blocks if b.place < positions[0] and not _is_mostly_links(b)
            ]
            main_blocks = [*_get_lead_blocks(preceding, main), *main_blocks]
        return [
            b
            for b in main_blocks
            if not (b.holder.tag in _LINK_CONTAINER_TAGS and _is_mostly_links(b))
        ]

    def _amounts(
        self, blocks: list[Block], find_container: _AncestorFinder
    ) -> dict[Element, float]:
        """Return the text length per container, scaling slots to their host-wide mean if known."""
        slot_lengths: Counter[int] = Counter()
        for block in blocks:
            slot_lengths[block.holder.token] += len(block.text)
        sizes: dict[Element, float] = defaultdict(float)
        for block in blocks:
            slot = block.holder.token
            scale = (self._slot_sizes.get(slot) or slot_lengths[slot]) / slot_lengths[
                slot
            ]
            sizes[find_container(block.holder)] += scale * len(block.text)
        return sizes


def _get_lead_blocks(preceding: list[Block], main: Element) -> list[Block]:
    """Return the headline before ``main``, plus the blocks in between if the two are siblings."""
    for i in reversed(range(len(preceding))):
        element = preceding[i].holder
        if (
            element.tag in HEADING_TAGS
            and element.parent is main.parent
            and main.parent.parent
        ):
            return preceding[i:]
        if element.tag == "h1" and not main.in_article:
            return [preceding[i]]
    return []


def _is_mostly_links(block: Block) -> bool:
    return 3 * block.linked > 2 * len(block.text)


class _AncestorFinder:
    """Finds the nearest ancestor-or-self that matches a predicate. Results are memoised."""

    def __init__(self, predicate):
        self._test, self._known = predicate, {None: None}

    def __call__(self, element: Element) -> Element | None:
        visited = []
        while element not in self._known and not self._test(element):
            visited.append(element)
            element = element.parent
        ancestor = self._known.setdefault(element, element)
        self._known.update(dict.fromkeys(visited, ancestor))
        return ancestor
