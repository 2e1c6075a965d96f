"""Licenses that resemble each other are told apart, and each notice is judged by its own words."""

import pytest

from listinglens.llm import license_scan


@pytest.fixture(scope="module")
def scanner():
    return license_scan.Scanner()


def names(scanner, text):
    return [notice[0] for notice in scanner.notices(text)]


@pytest.mark.parametrize("name, text", [
    ("GPL", "Licensed under the GNU General Public License."),
    ("LGPL", "Licensed under the GNU Lesser General Public License."),
    ("LGPL", "licensed under the GNU\n# Lesser General Public License"),
    ("AGPL", "It is released under the GNU Affero General Public License and runs anywhere."),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY-SA", "Licensed under CC-BY-SA 3.0"),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution Non-Commercial 2.5 License."),
    ("CC-BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivs 3.0 International License."),
])
def test_similar_licenses(scanner, name, text):
    assert names(scanner, text) == [name]


def test_every_wording_is_found_as_its_own(scanner):
    for name, text in license_scan.TEMPLATES:
        for around in ("{}", "blue green red. {} red green blue", "a b c\n" * 50 + "{}\n" + "d e f\n" * 50):
            assert set(names(scanner, around.format(text))) == {name}, text


def test_words_elsewhere_do_not_decide(scanner):
    bare = "Released under the " + "Mit "
    for text in (bare, bare + "word " * 40 + "license", "license " + "word " * 40 + bare):
        assert names(scanner, text) == []


def test_prose_about_licenses_is_no_notice(scanner):
    text = "She lost her driving license. Permission to park comes from the city, with Mit and Apache as neighbours. "
    assert names(scanner, text * 20) == []
