"""Jobs that turn raw web documents, pages and chats into model training data."""
