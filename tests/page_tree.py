"""A simple, slow reference HTML parser for the scraping tests, built on the standard library's html.parser."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from broadsheet.functions.markup import VOID_TAGS


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    children: list = field(default_factory=list)

    def elements(self):
        return [child for child in self.children if isinstance(child, Node)]

    def descendants(self):
        return [
            node for child in self.elements() for node in (child, *child.descendants())
        ]

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child.text() if isinstance(child, Node) else child.strip()
            for child in self.children
        )

    def is_like(self, compound_selector):
        tag = re.match(r"\w*", compound_selector)[0]
        classes = (self.attributes.get("class") or "").split()
        return (
            tag in ("", self.tag)
            and all(
                name in classes for name in re.findall(r"\.([\w-]+)", compound_selector)
            )
            and all(
                self.attributes.get(name) == value
                for name, value in re.findall(r"\[(.*)='(.*)'\]", compound_selector)
            )
            and (
                ":last-child" not in compound_selector
                or self.parent.elements()[-1] is self
            )
        )

    def select(self, selector):
        matches = {self}
        for compound_selector in selector.split():
            matches = {
                node
                for ancestor in matches
                for node in ancestor.descendants()
                if node.is_like(compound_selector)
            }
        return [node for node in self.descendants() if node in matches]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.current = self.current.children[-1]

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Node(tag, dict(attrs), self.current))
        self.in_text = False

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.current = node.parent
        self.in_text = False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        self.current.children.append(
            (self.current.children.pop() if self.in_text else "") + data
        )
        self.in_text = True


def parse(html):
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
