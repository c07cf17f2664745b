"""Signatures of licences, written as expressions over lower-case words.

A blank stands for any gap between words, ` ?` for a gap or none, and `*` for up
to twelve words of any kind, such as the name of an owner. Groups hold no groups.
Notices name a licence and its version, sentences stand only in the licence's own
text, names mention it, and hints tell of rights without naming a licence.
"""

NOTICES = {
    "agpl-3.0": ("gnu affero general public license as published by the free software foundation (?:either )?version 3",),
    "apache-2.0": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "licensed to the apache software foundation asf under one or more contributor license agreements",
    ),
    "bsl-1.0": ("distributed under the boost software license version 1 0",),
    "cddl-1.0": ("subject to the terms of the common development and distribution license version 1 0",),
    "epl-1.0": ("made available under the terms of the eclipse public license v ?1 0",),
    "epl-2.0": ("made available under the terms of the eclipse public license (?:v )?2 0",),
    "gpl-2.0": (
        "gnu general public license as published by the free software foundation (?:either )?version 2",
        "gnu general public license version 2 as published by the free software foundation",
    ),
    "gpl-3.0": ("gnu general public license as published by the free software foundation (?:either )?version 3",),
    "lgpl-2.1": ("gnu lesser general public license as published by the free software foundation (?:either )?version 2 1",),
    "lgpl-3.0": ("gnu lesser general public license as published by the free software foundation (?:either )?version 3",),
    "mpl-1.1": ("the contents of this file are subject to the mozilla public license version 1 1",),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "ofl-1.1": ("this font software is licensed under the sil open font license version 1 1",),
}

SENTENCES = {
    "afl": ("licensed under the academic free license version",),
    "agpl": (
        "the gnu affero general public license is a free copyleft license",
        "your modified version must prominently offer all users interacting with it remotely through a computer network",
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ),
    "apache-1.1": (
        "this product includes software developed by the apache software foundation",
        "products derived from this software may not be called apache nor may apache appear in their name",
    ),
    "apache-2.0": (
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
        "you must cause any modified files to carry prominent notices stating that you changed the files",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable",
        "if you institute patent litigation against any entity including a cross claim or counterclaim in a lawsuit alleging that the work",
        "if the work includes a notice text file as part of its distribution",
    ),
    "artistic-1.0": (
        "the copyright holder maintains some semblance of artistic control over the development of the package",
        "you may otherwise modify your copy of this package in any way provided that you insert a prominent notice in each changed file",
    ),
    "artistic-2.0": ("this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed",),
    "autoconf-exception": ("a program that contains a configuration script generated by autoconf",),
    "beerware": (
        "as long as you retain this notice you can do whatever you want with this stuff",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    "bison-exception": ("you may create a larger work that contains part or all of the bison parser skeleton",),
    "bitstream-vera": ("no copy of one or more of the font software typefaces may be sold by itself",),
    "blue-oak": ("each contributor licenses you to do everything with this software that would otherwise infringe",),
    "bsd": (
        "redistribution and use in source and binary forms",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
        "this software is provided by * as is and any express or implied warranties",
        "in no event shall * be liable for any direct indirect incidental special exemplary or consequential damages",
    ),
    "bsd-2-clause-views": ("should not be interpreted as representing official policies either expressed or implied of",),
    "bsd-3-clause": (
        "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software",
        "neither the name of * nor the names of (?:its|their|any|other) contributors may be used to endorse",
        "the name of the author may not be used to endorse or promote products derived from this software",
    ),
    "bsd-3-clause-clear": ("no express or implied licenses to any party s patent rights are granted by this license",),
    "bsd-4-clause": ("all advertising materials mentioning features or use of this software must display the following",),
    "bsl-1.0": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
        "solely in the form of machine executable object code generated by a source language processor",
    ),
    "busl-1.1": (
        "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work",
        "effective on the change date or the fourth anniversary of the first publicly available distribution",
    ),
    "cc": (
        "this work is licensed under (?:a|the) creative commons",
        "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons",
        "the work as defined below is provided under the terms of this creative commons public license",
    ),
    "cc-by": ("you must give appropriate credit provide a link to the license and indicate if changes were made",),
    "cc-by-nc": (
        "you may not use the material for commercial purposes",
        "primarily intended for or directed toward commercial advantage or private monetary compensation",
    ),
    "cc-by-nd": ("if you remix transform or build upon the material you may not distribute the modified material",),
    "cc-by-sa": (
        "if you remix transform or build upon the material you must distribute your contributions under the same license as the original",
        "if you alter transform or build upon this work you may distribute the resulting work only under the same",
    ),
    "cc0-1.0": (
        "the person who associated a work with this deed has dedicated the work to the public domain",
        "to the extent possible under law * waived all copyright and related or neighboring rights",
        "irrevocably and unconditionally waives abandons and surrenders all of affirmer s copyright and related rights",
    ),
    "cddl": ("you can obtain a copy of the license at usr src opensolaris license or http www opensolaris org",),
    "cecill": (
        "this software is governed by the cecill",
        "ce logiciel est régi par la licence cecill",
    ),
    "classpath-exception": (
        "linking this library statically or dynamically with other modules is making a combined work based on this library",
        "permission to link this library with independent modules to produce an executable",
    ),
    "commons-clause": ("the license does not grant to you the right to sell the software",),
    "cpl-1.0": ("the accompanying program is provided under the terms of this common public license",),
    "elastic-2.0": (
        "you may not provide the software to third parties as a hosted or managed service",
        "you may not move change disable or circumvent the license key functionality in the software",
    ),
    "epl": (
        "the accompanying program is provided under the terms of this eclipse public license",
        "any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement",
    ),
    "eupl": (
        "this european union public licence the eupl applies to the work",
        "licensed under the eupl",
    ),
    "fair": ("usage of the works is permitted provided that this instrument is retained with the works",),
    "font-exception": ("if you create a document which uses this font and embed this font or unaltered portions of this font",),
    "freetype": ("portions of this software are copyright * the freetype project",),
    "gcc-exception": ("you have permission to propagate a work of target code formed by combining the runtime library with independent modules",),
    "gfdl": (
        "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license",
        "with no invariant sections no front cover texts and no back cover texts",
        "the purpose of this license is to make a manual textbook or other functional and useful document free",
    ),
    "gnu": (
        "everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed",
        "you can redistribute it and or modify it under the terms of the gnu",
    ),
    "gpl": (
        "this program is distributed in the hope that it will be useful but without any warranty",
        "this program comes with absolutely no warranty for details type show w",
    ),
    "gpl-2.0": (
        "the gnu general public license is intended to guarantee your freedom to share and change free software",
        "which contains a notice placed by the copyright holder saying it may be distributed under the terms of this general public license",
        "activities other than copying distribution and modification are not covered by this license they are outside its scope",
    ),
    "gpl-3.0": (
        "the gnu general public license is a free copyleft license for software and other kinds of works",
        "the licenses for most software and other practical works are designed to take away your freedom to share and change the works",
        "to propagate a work means to do anything with it that without permission would make you directly or secondarily liable",
        "no covered work shall be deemed part of an effective technological measure",
    ),
    "hpnd": ("permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted",),
    "ijg": ("this software is based in part on the work of the independent jpeg group",),
    "info-zip": ("for the purposes of this copyright and license info zip is defined as the following set of individuals",),
    "isc": (
        "permission to use copy modify (?:and )?(?:or )?distribute this software",
        "the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness",
        "any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious action",
    ),
    "json": ("the software shall be used for good not evil",),
    "lgpl": (
        "this library is distributed in the hope that it will be useful but without any warranty",
        "this license applies to any software library or other program which contains a notice",
        "contains no derivative of any portion of the library but is designed to work with the library by being compiled or linked with it",
    ),
    "lgpl-3.0": (
        "incorporates the terms and conditions of version 3 of the gnu general public license supplemented by the additional permissions",
        "a combined work is a work produced by combining or linking an application with the library",
    ),
    "libpng": (
        "the png reference library is supplied as is",
        "the contributing authors and group 42 inc disclaim all warranties",
    ),
    "linux-syscall-note": ("this copyright does not cover user programs that use kernel services by normal system calls",),
    "llvm-exception": ("as a result of your compiling your source code portions of this software are embedded into an object form of such source code",),
    "lppl": (
        "this work may be distributed and or modified under the conditions of the latex project public license",
        "this work has the lppl maintenance status",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy",
        "this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        "in no event shall the authors or copyright holders be liable for any claim damages or other liability",
    ),
    "mpl-1.1": ("the initial developer hereby grants you a world wide royalty free non exclusive license subject to third party intellectual property claims",),
    "mpl-2.0": (
        "if a copy of the mpl was not distributed with this file you can obtain one at",
        "this source code form is incompatible with secondary licenses as defined by the mozilla public license",
    ),
    "ms-pl": ("if you bring a patent claim against any contributor over patents that you claim are infringed by the software",),
    "ms-rl": ("for any file you distribute that contains code from the software in source code or binary format you must provide recipients the source code to that file",),
    "mulan": ("is licensed under mulan psl",),
    "ncsa": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction",),
    "odbl-1.0": (
        "is made available under the open database license",
        "any rights in individual contents of the database are licensed under the database contents license",
    ),
    "ofl": (
        "the fonts and derivatives however cannot be released under any other type of license",
        "neither the font software nor any of its individual components in original or modified versions may be sold by itself",
    ),
    "ogl-uk": ("contains public sector information licensed under the open government licence",),
    "openssl": (
        "this product includes software developed by the openssl project for use in the openssl toolkit",
        "this product includes cryptographic software written by eric young",
    ),
    "openssl-exception": ("permission to link the code of portions of this program with the openssl library",),
    "osl": ("licensed under the open software license version",),
    "perl": ("redistribute it and or modify it under the same terms as perl itself",),
    "php": (
        "this product includes php software freely available from",
        "products derived from this software may not be called php nor may php appear in their name",
    ),
    "psf": (
        "this license agreement is between the python software foundation",
        "psf is making python available to licensee on an as is basis",
    ),
    "rail": ("you shall require all of your users who use the model or a derivative of the model to comply with the terms",),
    "ruby": ("you may make and give away verbatim copies of the source form of the software without restriction",),
    "sleepycat": ("redistributions in any form must be accompanied by information on how to obtain complete source code",),
    "sspl-1.0": (
        "you must make the service source code available via network download to everyone at no charge",
        "the functionality of the program or a modified version available to third parties as a service",
    ),
    "tcl": ("the authors hereby grant permission to use copy modify distribute and license this software and its documentation for any purpose",),
    "unicode": ("permission is hereby granted free of charge to any person obtaining a copy of the unicode data files",),
    "unlicense": (
        "this is free and unencumbered software released into the public domain",
        "anyone is free to copy modify publish use compile sell or distribute this software",
        "we make this dedication for the benefit of the public at large and to the detriment of our heirs and successors",
    ),
    "upl-1.0": ("any and all copyright rights in the software and any and all patent rights owned or freely licensable by each licensor",),
    "vim": ("there are no restrictions on distributing unmodified copies of vim",),
    "w3c": ("you the licensee agree that you have read understood and will comply with the following terms and conditions",),
    "wtfpl": ("everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed",),
    "x11": ("the name of * shall not be used in advertising or otherwise to promote the sale use or other dealings in this software",),
    "zlib": (
        "in no event will the authors be held liable for any damages arising from the use of this software",
        "the origin of this software must not be misrepresented you must not claim that you wrote the original software",
        "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
        "this notice may not be removed or altered from any source distribution",
    ),
}

NAMES = {
    "0bsd": ("0bsd", "zero clause bsd"),
    "bsd": ("bsd (?:style )?licen[sc]e", "berkeley software distribution license"),
    "bsd-2-clause": ("simplified bsd", "2 clause bsd", "two clause bsd", "bsd 2 clause", "freebsd license"),
    "bsd-3-clause": ("modified bsd licen[sc]e", "new bsd licen[sc]e", "revised bsd licen[sc]e", "3 clause bsd", "three clause bsd", "bsd 3 clause"),
    "bsd-4-clause": ("original bsd licen[sc]e", "4 clause bsd", "bsd 4 clause"),
    "blue-oak": ("blue oak model license",),
    "busl-1.1": ("business source license",),
    "cc": ("creative commons licen[sc]e", "creative commons"),
    "cc0-1.0": ("cc0(?: 1 0)?(?: universal)?",),
    "cdla": ("community data license agreement",),
    "commons-clause": ("commons clause license condition",),
    "cpl-1.0": ("common public license",),
    "efl": ("eiffel forum license",),
    "elastic-2.0": ("elastic license",),
    "eula": ("end user licen[sc]e agreement",),
    "freetype": ("freetype project license", "freetype license"),
    "hpnd": ("historical permission notice and disclaimer",),
    "ipl-1.0": ("ibm public license",),
    "isc": ("isc licen[sc]e",),
    "json": ("json license",),
    "licence-ouverte": ("licence ouverte",),
    "llama": ("llama * community license agreement",),
    "lppl": ("latex project public license",),
    "mit": ("mit licen[sc]e", "expat licen[sc]e", "x11 licen[sc]e"),
    "mit-0": ("mit no attribution",),
    "ms-pl": ("microsoft public license",),
    "ms-rl": ("microsoft reciprocal license",),
    "mulan": ("mulan permissive software license",),
    "ncsa": ("university of illinois ncsa open source license",),
    "npl": ("netscape public license",),
    "odc-by": ("open data commons attribution license",),
    "ofl": ("sil open font license", "open font license"),
    "ogl-uk": ("open government licence",),
    "openssl": ("openssl license",),
    "pddl": ("public domain dedication and licen[sc]e",),
    "perl": ("perl artistic license",),
    "php": ("php license",),
    "polyform": ("polyform noncommercial license", "polyform shield license", "polyform small business license", "polyform strict license"),
    "postgresql": ("postgresql license",),
    "psf": ("python software foundation license", "psf license"),
    "qpl": ("q public license",),
    "rail": ("openrail", "openrail m", "bigscience rail license"),
    "rpl": ("reciprocal public license",),
    "ruby": ("ruby license",),
    "sissl": ("sun industry standards source license",),
    "sleepycat": ("sleepycat license",),
    "sspl-1.0": ("server side public license",),
    "ubuntu-font": ("ubuntu font licen[sc]e",),
    "unicode": ("unicode license agreement",),
    "unlicense": ("the unlicense",),
    "upl-1.0": ("universal permissive license",),
    "vim": ("vim license",),
    "w3c": ("w3c software notice and license", "w3c software and document notice"),
    "wtfpl": ("wtfpl",),
    "zlib": ("zlib (?:libpng )?licen[sc]e", "libpng license"),
    "zpl": ("zope public license",),
}

HINTS = {
    "all-rights-reserved": ("all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados"),
    "proprietary": (
        "proprietary and confidential",
        "confidential and proprietary",
        "proprietary software",
        "proprietary licen[sc]e",
        "unauthorized copying of this file via any medium is strictly prohibited",
        "may be reproduced stored in a retrieval system or transmitted in any form",
        "may not be published broadcast rewritten or redistributed",
        "the software is licensed not sold",
        "you may not reverse engineer decompile or disassemble",
        "by installing copying or otherwise using the software you agree to be bound",
    ),
    "public-domain": ("(?:released |dedicated |placed )?(?:in |into |to )?the public domain", "public domain mark", "gemeinfrei", "dominio público", "domaine public"),
}

# Priority of each kind; versioned names and identifiers of the licence families lie between them.
RANKED = ((95, NOTICES), (90, SENTENCES), (60, NAMES), (45, HINTS))
