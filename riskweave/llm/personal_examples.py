"""Made-up texts with and without personal data, from which the trees of ``personal_data`` learn beside the corpus.

A corpus may hold few candidates that the strict rules settle, or none. These
examples are always there, so candidates are judged alike at every table size.
All numbers and names are invented, from a fixed seed.
"""

from __future__ import annotations

import random

WORDS = ("the of and house river old green when table walks seven under market il der die und nicht wenn Haus la les une "
         "maison avec pour el los una casa para con").split()
NAMES = "anna jonas maria luis claire peter info sales office ines".split()
SURNAMES = "berg smith lopez martin weber jones moreau diaz".split()
VERBS = "look arrived meeting shop sits read more sold stay open".split()
HOSTS = "example sample-shop test-site mail7 northwind uni-town".split()
ENDINGS = "com org net de fr es info io".split()
CUES = {"email": ("mail", "e-mail:", "contact", "Kontakt:", "write to", "correo"), "ip": ("host", "server", "from", "address"),
        "card": ("card", "Visa", "Karte", "carte", "tarjeta"),
        "phone": ("call", "phone", "Tel.", "Telefon", "fax:", "mobile", "llame al", "appelez le")}
VARIANTS = 16  # texts made from each form
#: Per kind: forms, whether they are personal data, and whether a telling word goes before (None: in half of the texts).
#: "#" is any digit, "N" one of 1-9, "C" a card number of 16 digits, "D" one in groups of four, "X" and "Y" the same
#: with a wrong check digit, "A" one of 15 in groups of 4, 6 and 5, "S" one with dots or double spaces between its groups,
#: "h" a hexadecimal digit; words in braces are drawn from the lists above. Every second part between bars is a span; a form without bars is one as a whole.
FORMS = {
    "card": [("|C| |C|", True, None), ("|C| |C| |C|", True, None), ("N# |C|", True, None), ("|C| ###", True, None),
             ("|D| |D|", True, None), ("A", True, None), ("|A| |A|", True, None), ("S", True, None), ("X", False, None), ("X X", False, None), ("Y Y", False, None),
             ("0000000000000000 0000000000000000", False, None), ("1111111111111117 ##", False, None)],
    "phone": [("N## ### ####", True, None), ("(N##) ###-####", True, None), ("N##-###-####", True, None),
              ("N##.###.####", True, True), ("0N# N#######", True, None), ("0N## N######", True, None), ("(0N#) ### ### ##", True, None),
              ("0N##/N######", True, None), ("0N ## ## ## ##", True, None), ("00N# N# #######", True, None), ("0N#########", True, None),
              ("N## ### ###", True, True), ("N## ## ## ##", True, True), ("N##-####", True, True), ("N## ### ###", False, False),
              ("N## ## ## ##", False, False), ("N##-####", False, False), ("N# ### ###", False, False), ("N#.###.###", False, False),
              ("20##-0N-1#", False, None), ("1#.0N.20##", False, None), ("0N.0N.20##", False, None), ("0N/1#/19##", False, None),
              ("19##-20##", False, False), ("20## 20## 20##", False, False), ("978-3-16-######-#", False, False),
              ("N## ### #### ####", False, False), ("00#### ####", False, False)],
    "email": [("{name}.{surname} [at] {host}.{end}", True, None), ("{name} [at] {host}.{end}", True, None), ("{name} (at) {host}.{end}", True, None),
              ("{name}(at){host}(dot){end}", True, None), ("{name} [at] {host} [dot] {end}", True, None), ("{name} at {host} dot {end}", True, None),
              ("{name}.{surname} at {host}.{end}", True, None), ("{name} at {host}.{end}", True, True), ("{name} @ {host}.{end}", True, None),
              ("{verb} at {host}.{end}", False, False), ("{verb} at {host}.{end}", False, False), ("{verb} at 1#.##", False, None),
              ("{verb} @ #.##", False, None), ("{verb} (at) N#.#", False, None), ("{verb} at home.Then", False, None)],
    "ip": [("N#[.]N#[.]#[.]N#", True, None), ("1##.N#.N[.]N#", True, None), ("1## . N# . # . N#", True, None), ("10[dot]0[dot]#[dot]N#", True, None),
           ("2001:db8::N", True, None), ("fe80::hhhh:hhhh:hhhh:hhhh", True, None), ("2001:db8:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", True, None),
           ("1#:3#:4#", False, None), ("hh:hh:hh:hh:hh:hh", False, None), ("0N:1#:2#:3#", False, None), ("a::b", False, None), ("3##.N.N.N.#", False, None)],
}


def check_digit(body: str) -> str:
    """The digit that makes ``body`` pass the Luhn check when it is put at the end."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(body)))
    return str(-total % 10)


def _filled(part: str, kind: str, rng: random.Random) -> str:
    if kind == "email":
        part = part.format(name=rng.choice(NAMES), surname=rng.choice(SURNAMES), verb=rng.choice(VERBS), host=rng.choice(HOSTS),
                           end=rng.choice(ENDINGS))
    out = []
    for c in part:
        if kind == "card" and c in "ACDSXY":
            body = rng.choice("23456789") + "".join(rng.choices("0123456789", k=13 if c == "A" else 14))
            last = (int(check_digit(body)) + (rng.randint(1, 9) if c in "XY" else 0)) % 10
            number = f"{body}{last}"
            gap = rng.choice((".", "  ")) if c == "S" else " "
            cuts = (0, 4, 10, 15) if c == "A" else (0, 4, 8, 12, 16)
            out.append(number if c in "CX" else gap.join(number[i:j] for i, j in zip(cuts, cuts[1:])))
        elif kind == "ip" and c == "h":
            out.append(rng.choice("0123456789abcdef"))
        else:
            out.append(rng.choice("0123456789") if c == "#" else rng.choice("123456789") if c == "N" else c)
    return "".join(out)


def examples() -> list[dict]:
    """Texts, each with the kind it is about and the places ("start:end") of its personal data of that kind."""
    rng, out = random.Random(7), []
    for kind, forms in FORMS.items():
        for form, personal, cue in forms:
            for i in range(VARIANTS):
                before = rng.choices(WORDS, k=rng.randint(0, 6))
                if cue or cue is None and i % 2:
                    before.append(rng.choice(CUES[kind]))
                text, spans = "".join(w + " " for w in before), []
                parts = form.split("|") if "|" in form else ["", form]
                for k, part in enumerate(parts):
                    value = _filled(part, kind, rng)
                    if personal and k % 2:
                        spans.append(f"{len(text)}:{len(text) + len(value)}")
                    text += value
                text += "".join(" " + w for w in rng.choices(WORDS, k=rng.randint(0, 6)))
                out.append({"id": len(out), "text": text, "about": kind, "places": spans})
    return out
