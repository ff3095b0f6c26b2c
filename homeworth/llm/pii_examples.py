"""Synthetic texts with labelled PII, for training the span model when no labelled data is available.

All names, numbers and credentials are randomly generated. The texts also include hard negatives that resemble PII.
"""

import random
import re
import string
from collections.abc import Iterator

from homeworth.llm.pii_patterns import KINDS, Span, passes_luhn
from homeworth.llm.pii_segments import VOCABULARY

# Template syntax: # is a digit, ^ an uppercase letter, and <name> a placeholder filled by _ExampleGenerator.
# Each kind maps to (prefix templates, entity templates).
_ENTITY_TEMPLATES = {
    "email": (
        ("", "", "mail: ", "write to "),
        (
            "<word>@<word>.<domain>",
            "<word>.<word>@<word>.<word>",
            "<word>.##@<word>#.<word>.<domain>",
            "<word>_<word>#@<word>-<word>.<domain>",
            "<word> [at] <word> [dot] <domain>",
            "<word>(at)<word>.<domain>",
            "<word>.<word> (at) <word> (dot) <domain>",
            "<word> at <word> dot <domain>",
            "<word>[at]<word>[dot]<domain>",
            "<word> dot <word> at <word> dot <domain>",
            "<word>.<word> [at] <word>.<domain>",
            "<word>.<word> at <word>.<domain>",
        ),
    ),
    "ip": (
        ("", "", "from ", "host "),
        (
            "<byte>.<byte>.<byte>.<byte>",
            "<byte>.<byte>.<byte>.<byte>",
            "<hex>:<hex>::<hex>:<hex>",
            "<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>",
        ),
    ),
    "card": (
        ("", "", "card ", "Visa: "),
        ("################", "#### #### #### ####", "####-####-####-####"),
    ),
    "phone": (
        (
            "",
            "",
            "",
            "Tel. ",
            "phone: ",
            "call ",
            "call me on ",
            "Mobile ",
            "fax number ",
        ),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "0## #### ####",
            "0# ## ## ## ##",
            "0###/#######",
            "### ### ####",
        ),
    ),
    "account": (
        ("", "", "IBAN ", "account number: ", "SSN ", "acct. "),
        (
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "###-##-####",
            "^^####################",
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
        ),
    ),
    "secret": (
        (
            '<secret> = "',
            "<secret>=",
            "<secret>: ",
            "<secret> = '",
            "the <secret> is ",
            'api_key = "',
            "Bearer ",
        ),
        ("<hex>" * 10, "<key>", "<word>_<key>", "<word>-<key>", "<Word>##<word>"),
    ),
    "name": (
        (
            "<Title>. ",
            "<Title>. ",
            "<Title> ",
            "Dear ",
            "my name is ",
            "Name: ",
            "Regards, ",
            "Sincerely, ",
            "signed ",
        ),
        (
            "<Word> <Word>",
            "<Word> <Word>",
            "<Word> <Word>",
            "<Word>",
            "<Word> ^. <Word>",
            "<Word> <Word>-<Word>",
            "<Word> <Word> <Word>",
            "<Word> van <Word>",
            "<Word> de <Word>",
        ),
    ),
    "address": (
        ("", "", "at ", "address: "),
        (
            "<number> <Word> <Street>",
            "<number> <Word> <Word> <Street>",
            "<number> <Word> <Street>, <Word>, ^^ #####",
            "<number> <Word> <Street>, <Word> #####",
        ),
    ),
    "birthdate": (
        (
            "born ",
            "born on ",
            "was born on ",
            "DOB: ",
            "date of birth: ",
            "birthday is ",
        ),
        (
            "19##-0#-1#",
            "0#/1#/19##",
            "1#.0#.19##",
            "<day> <Month> 19##",
            "<Month> <day>, 19##",
        ),
    ),
}

# Templates that count as PII only after these prefixes: plain words used as credentials, and names with no cue word.
_PLAIN_ENTITY_TEMPLATES = {
    "secret": (
        ("^^_<SECRET>=", "<word>_<secret>=", '<word>_<secret> = "', '<secret> = "'),
        ("<word>", "<letters>"),
    ),
    "name": (
        ("<word> ", "<word> ", "<joining> ", "<word>. <Word> ", *["\n<Word> "] * 3),
        ("<Word> <Word>",),
    ),
}

_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "<number>",
    "#####",
    "########",
    "in 20##",
    "(20##)",
    "19##-20##",
    "##%",
    "$##.##",
    "#,###,###",
    "# ### ###",
    "#.#####",
    "##:##",
    "##:##:##",
    "#.#",
    "#.##.#",
    "<Word>, Version #.#.",
    "version #.",
    "^^ ^^-^^ #.#.",
    "v#.#",
    "<Word>-#.#",
    "20##-0#-1#",
    "on 0#/1#/20##",
    "1#.0#.20##",
    "on <day> <Month> 20##",
    "<Month> <day>, 20##",
    "20##-0#-1# ##:##",
    "pages ###-###",
    "ISBN 978-#-####-####-#",
    "order ########",
    "invoice 20##-#####",
    "commit " + "<hex>" * 10,
    "checksum: " + "<hex>" * 8,
    "<number> <Word> <Word>",
    "<number> <word> <street>",
    "<Word> <Word> <Word>",
    "<word>#",
    "^#",
    "##th",
    "@<word>",
    "<number> <number> <number>",
    "www.<word>.<domain>/<word>/####",
    "<any>",
    "<any> <word>",
    "the <any> of <word>",
    "the <secret> is <word>",
    "<secret> <word>",
    "<secret>. <Word>",
    "the <naming>. <Word>",
    "<naming> of <Word>",
    "<naming> <word>. <Word>",
    "at <word>. <Word>",
    "<Title> <word>",
    "<naming> is <word>",
    "the <Word> <Body>",
    "<Word> <Body>, Version #.#.",
    "the ^^^ <Word> <Word> <Body>",
    "<Word> <Body>",
    "<word> at <word>.<domain>",
    "<word>." + " <Word>" * 5,
    "<word>" + " <Word>" * 8,
    "<word> at <word>",
    "<word> at <domain>",
    "<word> at <word> <domain>",
)


def generate_synthetic_examples(
    count: int = 4000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    generator = _ExampleGenerator(seed)
    return (generator.example() for _ in range(count))


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list[Span]]:
        noise = self.choice([""] * 12 + ["!!", " |", "***", "%%%", "###", "$$$", "&&&"])
        text, spans = self._prose(noise), []
        for _ in range(self.choice([1, 1, 2])):
            if self.random() < 0.45:
                text += self._fill(self.choice(_HARD_NEGATIVE_TEMPLATES))
            else:
                kind = self.choice(KINDS)
                templates_by_kind = (
                    _PLAIN_ENTITY_TEMPLATES
                    if kind in _PLAIN_ENTITY_TEMPLATES and self.random() < 0.4
                    else _ENTITY_TEMPLATES
                )
                prefix, entity = (
                    self._fill(self.choice(templates))
                    for templates in templates_by_kind[kind]
                )
                if kind == "card":
                    entity = next(
                        filter(
                            self._is_card,
                            (entity[:-1] + digit for digit in string.digits),
                        )
                    )
                if prefix.startswith("\n") and not spans:
                    text = self.choice(["", text])
                start = len(text + prefix)
                spans.append(
                    Span(
                        "card" if self._is_card(entity) else kind,
                        start,
                        start + len(entity),
                    )
                )
                text += (
                    prefix
                    + entity
                    + (prefix[-1] if prefix.endswith(("'", '"')) else "")
                )
            text += (
                self.choice(["", "", "", ".", ",", ";"]) + noise + self.choice("    \n")
            )
            text += self._prose(noise, least=1)
        return text[: spans[-1].end] if spans and self.random() < 0.1 else text, spans

    @staticmethod
    def _is_card(entity: str) -> bool:
        digits = re.sub("[ -]", "", entity)
        return len(digits) == 16 and digits.isdigit() and passes_luhn(digits)

    def _prose(self, noise: str, least: int = 0) -> str:
        # Avoid consecutive capitalised words, which would look like an unlabelled name.
        templates = (
            ["<word>"] * 10 + ["<joining>"] * 3 + ["<word>,", "<word>.", "^^^", "at"]
        )
        templates += ["<word>. <Word> <word>", "<Word> <word>"]
        return "".join(
            self._fill(self.choice(templates)) + noise + " "
            for _ in range(self.randint(least, 5))
        )

    def _fill(self, template: str) -> str:
        return re.sub(
            r"[#^]|<(\w+)>", lambda match: self._part(match[1] or match[0]), template
        )

    def _part(self, placeholder: str) -> str:
        if placeholder.istitle():
            return self._part(placeholder.lower()).capitalize()
        if placeholder.isupper():
            return self._part(placeholder.lower()).upper()
        if placeholder == "any" or placeholder in VOCABULARY:
            return self.choice(
                VOCABULARY.get(placeholder, " ".join(VOCABULARY.values())).split()
            )
        if max_value := {
            "byte": 255,
            "day": 28,
            "number": 10 ** self.randint(1, 4),
        }.get(placeholder):
            return str(self.randint(1, max_value))
        alphabet, min_length, max_length = {
            "#": (string.digits, 1, 1),
            "^": (string.ascii_uppercase, 1, 1),
            "word": (string.ascii_lowercase, 3, 9),
            "letters": (string.ascii_letters, 12, 32),
            "hex": ("0123456789abcdef", 4, 4),
            "key": (string.ascii_letters + string.digits, 16, 48),
        }[placeholder]
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
