from lapledger.llm.cli import main

main()
