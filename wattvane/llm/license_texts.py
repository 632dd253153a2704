"""Labelled texts for licence classifier training and template matching."""

UNKNOWN = "unknown"
NO_NOTICE = "none"

# Standard notices and distinctive excerpts from the texts of well-known licence families.
TEMPLATES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-2-Clause",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL, version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the "
        "publisher.",
    ),
    "Public-Domain": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0-1.0",
    ),
}

# Licence notices that do not belong to any of the families above.
UNKNOWN_NOTICES = (
    "Licensed under the Eclipse Public License, version 2.0.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the Artistic License.",
    "This font software is licensed under the SIL Open Font License, Version 1.1.",
    "This work is licensed under the Open Government Licence, version 3.",
    "This database is made available under the Open Database License.",
    "This project is licensed under the terms of the zlib license.",
    "Licensed under the European Union Public Licence.",
    "Use of this software is subject to the terms of the end user license agreement.",
    "See the LICENSE file for the terms of use.",
    "SPDX-License-Identifier: Zlib",
)

# Hard negatives: synthetic sentences that share vocabulary with licence notices.
NON_LICENSE_TEXTS = (
    "The pilot had to renew a license before the end of the month.",
    "She studied at the MIT campus and later joined a software foundation.",
    "Er kam mit einer neuen Version 2.0.",
    "The Apache lived in the mountains, and the gnu lives on the plains.",
    "The general public has no copy of this file.",
    "All seats are reserved, and all rights of the tenants are protected by law.",
    "The prisoner was released under the terms of the agreement.",
    "Entry is free of charge to any person under the age of 3.",
    "This work is a creative project published by the library.",
    "Permission is granted provided that the following form is complete.",
    "The source code of this program is part of version 4.0.",
    "You may not use the commons for any purpose without a fee.",
    "A licensed guide is available, subject to international conditions.",
)
