SELECT item_no, token_no, token, tag FROM offers JOIN title_tokens ON title = name
