"""Reading the store's tables: declared schemas, the Store bundle, snapshot loads."""
