WITH claims AS ${claims},
${windowed}
${provider_windows}
