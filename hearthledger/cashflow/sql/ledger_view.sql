-- uses: named_entries
SELECT household_id, entry_id, year, month, type, category, account, amount, note, version
FROM named_entries
