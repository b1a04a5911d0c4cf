"""License notice templates for detecting the license of a document."""

# Standard notices and key sentences of widely used licenses, labelled with the SPDX identifier where there is one.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("All-Rights-Reserved", "All rights reserved"),
    *(
        (spdx_id, template.format(name=name, version=version))
        for spdx_id, name, version in (
            ("GPL-2.0", "GNU General Public License", "2"),
            ("GPL-3.0", "GNU General Public License", "3"),
            ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
            ("LGPL-3.0", "GNU Lesser General Public License", "3"),
            ("AGPL-3.0", "GNU Affero General Public License", "3"),
        )
        for template in (
            "licensed under the {name}, version {version}",
            "under the terms of the {name} as published by the Free Software Foundation, either version {version} of "
            "the License",
        )
    ),
    *(
        (f"CC-{code}-4.0", template.format(code=code, name=name))
        for code, name in (
            ("BY", "Attribution"),
            ("BY-SA", "Attribution-ShareAlike"),
            ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for template in (
            "licensed under CC {code} 4.0",
            "Creative Commons {name} 4.0 International",
        )
    ),
)
