"""DataFrame-to-DataFrame operators: cleaning, rules, delivery, locales, ordered scans."""
