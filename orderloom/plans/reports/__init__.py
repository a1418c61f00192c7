"""Order, invoice and supplier reports, each built as a lazy DataFrame over a `Ledger`."""
