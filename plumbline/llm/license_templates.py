"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. An ``exact`` template must match verbatim.

    Other templates allow edits, except to the words in braces, which distinguish similar licenses.
    """

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("cc-by", "CC BY", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("reserved", "All rights reserved", exact=True),
)

# Names, standard notices and clauses of common licenses.
NOTICES = (
    Template("agpl", "{GNU Affero General Public License}"),
    Template("apache-2.0", "{Apache License, Version 2.0}"),
    Template(
        "apache-2.0",
        'Licensed under the {Apache License}, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in {source and binary forms}, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    Template("cc-by", "{Creative Commons Attribution}"),
    Template("cc-by-nc", "{CC BY-NC}"),
    Template("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    Template("cc-by-nc-nd", "{CC BY-NC-ND}"),
    Template("cc-by-nc-sa", "{CC BY-NC-SA}"),
    Template("cc-by-nd", "{CC BY-ND}"),
    Template("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    Template("cc-by-sa", "{CC BY-SA}"),
    Template("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    Template("cc0", "{CC0 1.0}"),
    Template("gpl-2.0", "{GNU General Public License, version 2}"),
    Template("gpl-3.0", "{GNU General Public License, version 3}"),
    *(
        Template(
            f"gpl-{version}.0",
            "is free software: you can redistribute it and/or modify it under the terms of the "
            "{GNU General Public License} as published by the Free Software Foundation, either "
            f"{{version {version}}} of the License, or (at your option) any later version.",
        )
        for version in (2, 3)
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with "
        "or without fee} is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template("lgpl", "{GNU Lesser General Public License}"),
    Template("mit", "{the MIT License}"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), {to deal in} the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template("mpl", "{Mozilla Public License}"),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain.",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
