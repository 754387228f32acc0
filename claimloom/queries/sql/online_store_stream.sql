WITH offers AS ${offers}
${store_after_offers}
