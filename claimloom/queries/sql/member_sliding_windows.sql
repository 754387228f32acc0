WITH claims AS ${claims},
${windowed}
${member_windows}
